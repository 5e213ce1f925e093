-- Observations more than 10 percent away from the coin's previous arrived price.
WITH r AS (
  SELECT coin_id, source_file, line_no, landed_at, snapshot_date, price_usd,
         lag(price_usd) OVER (PARTITION BY coin_id ORDER BY landed_at, source_file, line_no) AS prev_price
  FROM market_quotes WHERE coin_id IS NOT NULL AND price_usd > 0
)
SELECT coin_id, source_file, line_no, landed_at, snapshot_date, prev_price, price_usd,
       price_usd / prev_price - 1 AS change
FROM r WHERE prev_price IS NOT NULL AND abs(price_usd / prev_price - 1) > 0.1
