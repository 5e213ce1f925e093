-- Rows of the four warehouse tables after seeding with the existing state.
SELECT 'stage' AS "table", CAST(0 AS BIGINT) AS rows
UNION ALL SELECT 'asset_dim', count(*) FROM asset_dim
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'fact', count(*) FROM snapshot_fact
