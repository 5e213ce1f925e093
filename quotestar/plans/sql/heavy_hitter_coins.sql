-- Coins holding at least one percent of all raw rows with a coin_id.
WITH c AS (SELECT coin_id, count(*) AS n FROM market_quotes WHERE coin_id IS NOT NULL GROUP BY coin_id)
SELECT coin_id, CAST(n AS DOUBLE) AS est_rows FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
