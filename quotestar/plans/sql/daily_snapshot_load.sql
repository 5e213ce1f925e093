-- The run date's fact rows: latest usable usd fetch date, its top 10, new coins keyed
-- in coin_id order above the highest key, the date keyed if new.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM market_responses),
p AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_extract(body, '$[*]') END AS els
  FROM r
), e AS (
  SELECT response_id, fetched_at, vs_currency, unnest(els) AS el, generate_subscripts(els, 1) AS position
  FROM p WHERE els IS NOT NULL
), typed AS (
  SELECT *, json_type(el) = 'OBJECT'
        AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.symbol') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.price_change_percentage_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.market_cap') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.total_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AS ok
  FROM e
)
, resp AS (
  SELECT response_id, fetched_at, lower(trim(vs_currency, ' ')) AS currency FROM p WHERE els IS NOT NULL
), ok AS (
  SELECT r.* FROM resp r
  WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.response_id = r.response_id
                    AND NOT (t.ok AND json_extract_string(t.el, '$.id') IS NOT NULL))
), chosen AS (
  SELECT * FROM ok WHERE currency = 'usd'
  QUALIFY row_number() OVER (PARTITION BY currency, CAST(fetched_at AS DATE)
                             ORDER BY fetched_at DESC, response_id DESC) = 1
), items AS (
  SELECT c.currency, json_extract_string(t.el, '$.id') AS coin_id, json_extract_string(t.el, '$.symbol') AS symbol,
         json_extract_string(t.el, '$.name') AS name,
         CAST(json_extract(t.el, '$.current_price') AS DOUBLE) AS price_usd,
         CAST(json_extract(t.el, '$.price_change_percentage_24h') AS DOUBLE) AS price_change_percentage_24h,
         CAST(json_extract(t.el, '$.market_cap') AS DOUBLE) AS market_cap_usd,
         CAST(json_extract(t.el, '$.total_volume') AS DOUBLE) AS volume_24h_usd,
         CAST(json_extract(t.el, '$.market_cap_rank') AS BIGINT) AS market_cap_rank,
         CAST(c.fetched_at AS DATE) AS snapshot_date
  FROM chosen c JOIN typed t ON t.response_id = c.response_id
), kept AS (
  SELECT * FROM items
  QUALIFY row_number() OVER (PARTITION BY currency, snapshot_date
                             ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
)

, d AS (SELECT max(CAST(fetched_at AS DATE)) AS day FROM chosen)
, day_rows AS (SELECT * FROM kept WHERE snapshot_date = (SELECT day FROM d))
, new_coins AS (
  SELECT coin_id, (SELECT coalesce(max(asset_key), 0) FROM asset_dim) + row_number() OVER (ORDER BY coin_id) AS asset_key
  FROM (SELECT DISTINCT coin_id FROM day_rows
        WHERE coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL))
), assets AS (SELECT asset_key, coin_id FROM asset_dim UNION ALL SELECT asset_key, coin_id FROM new_coins)
, dk AS (
  SELECT coalesce((SELECT max(date_key) FROM date_dim WHERE date = (SELECT day FROM d)),
                  (SELECT coalesce(max(date_key), 0) + 1 FROM date_dim)) AS date_key
)
SELECT CAST(dk.date_key AS BIGINT) AS date_key, CAST(a.asset_key AS BIGINT) AS asset_key, r.price_usd,
       r.price_change_percentage_24h, r.market_cap_usd, r.volume_24h_usd, r.market_cap_rank, r.snapshot_date
FROM day_rows r JOIN assets a ON a.coin_id = r.coin_id CROSS JOIN dk
