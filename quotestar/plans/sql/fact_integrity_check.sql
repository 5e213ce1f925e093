-- Fact rows with an unknown asset key, unknown date key, or mismatched date.
SELECT f.date_key, f.asset_key, f.snapshot_date, f.insert_ts, 'asset' AS problem FROM snapshot_fact f
WHERE NOT EXISTS (SELECT 1 FROM asset_dim a WHERE a.asset_key = f.asset_key)
UNION ALL
SELECT f.date_key, f.asset_key, f.snapshot_date, f.insert_ts, 'date' FROM snapshot_fact f
WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_key = f.date_key)
UNION ALL
SELECT f.date_key, f.asset_key, f.snapshot_date, f.insert_ts, 'date_mismatch' FROM snapshot_fact f
JOIN date_dim d ON d.date_key = f.date_key WHERE d.date IS DISTINCT FROM f.snapshot_date
