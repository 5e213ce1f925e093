-- New assets of the stage with consecutive keys above the current maximum.
WITH first AS (
  SELECT coin_id, snapshot_date AS first_seen, symbol, name FROM market_quotes
  WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date, symbol NULLS LAST, name NULLS LAST) = 1
)
SELECT CAST((SELECT coalesce(max(asset_key), 0) FROM asset_dim)
            + row_number() OVER (ORDER BY first_seen, coin_id) AS BIGINT) AS asset_key,
       coin_id, symbol, name, '' AS category, CAST(NULL AS DATE) AS launch_date
FROM first
