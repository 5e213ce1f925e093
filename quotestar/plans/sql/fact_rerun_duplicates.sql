-- Fact cells loaded more than once.
SELECT date_key, asset_key, CAST(count(*) AS BIGINT) AS rows, min(insert_ts) AS first_insert_ts,
       max(insert_ts) AS last_insert_ts
FROM snapshot_fact GROUP BY date_key, asset_key HAVING count(*) >= 2
