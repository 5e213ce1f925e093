-- Open, high, low, close and count of current prices per coin and date.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
  WHERE q.coin_id IS NOT NULL AND q.price_usd IS NOT NULL
)
SELECT coin_id, snapshot_date,
       arg_min(price_usd, (landed_at, source_file, line_no)) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       arg_max(price_usd, (landed_at, source_file, line_no)) AS close_price,
       CAST(count(*) AS BIGINT) AS observations
FROM cur GROUP BY coin_id, snapshot_date
