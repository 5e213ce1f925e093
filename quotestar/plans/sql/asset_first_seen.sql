-- First and last date, days and rows per coin, and whether the asset dimension knows it.
SELECT q.coin_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(DISTINCT snapshot_date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS rows,
       bool_or(a.coin_id IS NOT NULL) AS in_asset_dim
FROM market_quotes q
LEFT JOIN (SELECT DISTINCT coin_id FROM asset_dim) a ON a.coin_id = q.coin_id
WHERE q.coin_id IS NOT NULL
GROUP BY q.coin_id
