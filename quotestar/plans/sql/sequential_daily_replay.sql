-- Keys daily runs in date order assign to new coins (equal to one backfill).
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
SELECT asset_key, coin_id, first_seen AS first_loaded_date FROM new_assets
