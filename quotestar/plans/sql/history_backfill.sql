-- Top 10 per day of the current raw zone, loaded in one pass with new keys.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), kept AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
), first AS (
  SELECT coin_id, min(snapshot_date) AS first_seen FROM kept
  WHERE coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL) GROUP BY coin_id
), new_assets AS (
  SELECT CAST((SELECT coalesce(max(asset_key), 0) FROM asset_dim) + row_number() OVER (ORDER BY first_seen, coin_id) AS BIGINT) AS asset_key,
         coin_id, first_seen FROM first
)
, assets AS (SELECT asset_key, coin_id FROM asset_dim UNION ALL SELECT asset_key, coin_id FROM new_assets),
dates AS (
  SELECT date_key, date FROM date_dim
  UNION ALL
  SELECT (SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY date), date
  FROM (SELECT DISTINCT snapshot_date AS date FROM kept WHERE snapshot_date NOT IN (SELECT date FROM date_dim))
)
SELECT CAST(d.date_key AS BIGINT) AS date_key, CAST(a.asset_key AS BIGINT) AS asset_key, k.price_usd,
       k.price_change_percentage_24h, k.market_cap_usd, k.volume_24h_usd, k.market_cap_rank, k.snapshot_date
FROM kept k JOIN assets a ON a.coin_id = k.coin_id JOIN dates d ON d.date = k.snapshot_date
