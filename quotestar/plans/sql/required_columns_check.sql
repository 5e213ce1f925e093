-- Nulls in each table's required columns.
SELECT 'asset_dim' AS "table", 'asset_key' AS "column", CAST(count(*) FILTER (WHERE asset_key IS NULL) AS BIGINT) AS nulls FROM asset_dim
UNION ALL SELECT 'asset_dim', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM asset_dim
UNION ALL SELECT 'date_dim', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM date_dim
UNION ALL SELECT 'date_dim', 'date', count(*) FILTER (WHERE date IS NULL) FROM date_dim
UNION ALL SELECT 'fact', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM snapshot_fact
UNION ALL SELECT 'fact', 'asset_key', count(*) FILTER (WHERE asset_key IS NULL) FROM snapshot_fact
UNION ALL SELECT 'fact', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM snapshot_fact
UNION ALL SELECT 'stage', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM market_quotes
UNION ALL SELECT 'stage', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM market_quotes
