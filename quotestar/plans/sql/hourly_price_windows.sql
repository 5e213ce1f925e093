-- Per coin and whole UTC hour of landing time: rows, priced rows, min, max and mean price.
SELECT coin_id, time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(price_usd) AS BIGINT) AS priced, min(price_usd) AS min_price, max(price_usd) AS max_price,
       avg(price_usd) AS avg_price
FROM market_quotes WHERE coin_id IS NOT NULL GROUP BY ALL
