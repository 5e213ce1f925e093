-- Coins holding more than one asset key.
SELECT coin_id, list_sort(list(asset_key)) AS keys, CAST(count(*) AS BIGINT) AS key_count
FROM asset_dim GROUP BY coin_id HAVING count(*) >= 2
