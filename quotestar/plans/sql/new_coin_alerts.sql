-- Coins unknown to the asset dimension, at their first arrival.
WITH r AS (
  SELECT * FROM market_quotes
  WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL)
), f AS (SELECT coin_id, min(landed_at) AS first_landed_at FROM r GROUP BY coin_id)
SELECT f.coin_id, f.first_landed_at, min(r.snapshot_date) AS first_snapshot_date,
       min(r.name) AS first_name
FROM f JOIN r ON r.coin_id = f.coin_id AND r.landed_at = f.first_landed_at
GROUP BY f.coin_id, f.first_landed_at
