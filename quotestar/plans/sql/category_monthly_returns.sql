-- Average monthly return of assets per category.
WITH day AS (
  SELECT * FROM snapshot_fact
  QUALIFY row_number() OVER (PARTITION BY asset_key, snapshot_date
                             ORDER BY insert_ts DESC NULLS LAST, price_usd DESC NULLS LAST) = 1
)
, m AS (
  SELECT asset_key, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
         arg_max(price_usd, snapshot_date) / arg_min(price_usd, snapshot_date) - 1 AS ret
  FROM day WHERE price_usd > 0 GROUP BY ALL HAVING count(*) >= 2
), c AS (
  SELECT DISTINCT asset_key, unnest(string_split(category, ', ')) AS category
  FROM asset_dim WHERE category IS NOT NULL AND category <> ''
)
SELECT c.category, m.month, CAST(count(*) AS BIGINT) AS assets, avg(m.ret) AS mean_return
FROM m JOIN c USING (asset_key) GROUP BY c.category, m.month
