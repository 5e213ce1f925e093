-- Every staged row with both keys resolved against the extended dimensions.
WITH first AS (
  SELECT coin_id, snapshot_date AS first_seen FROM market_quotes
  WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date, symbol NULLS LAST, name NULLS LAST) = 1
), assets AS (
  SELECT asset_key, coin_id FROM asset_dim
  UNION ALL
  SELECT (SELECT coalesce(max(asset_key), 0) FROM asset_dim) + row_number() OVER (ORDER BY first_seen, coin_id), coin_id
  FROM first
), dates AS (
  SELECT date_key, date FROM date_dim
  UNION ALL
  SELECT (SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY date), date
  FROM (SELECT DISTINCT snapshot_date AS date FROM market_quotes
        WHERE snapshot_date NOT IN (SELECT date FROM date_dim))
)
SELECT CAST(d.date_key AS BIGINT) AS date_key, CAST(a.asset_key AS BIGINT) AS asset_key, q.price_usd,
       q.price_change_percentage_24h, q.market_cap_usd, q.volume_24h_usd, q.market_cap_rank, q.snapshot_date
FROM market_quotes q JOIN assets a ON a.coin_id = q.coin_id JOIN dates d ON d.date = q.snapshot_date
