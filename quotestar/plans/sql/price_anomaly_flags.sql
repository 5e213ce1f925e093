-- Raw prices more than 20 percent away from the coin's median price that day.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
  WHERE q.coin_id IS NOT NULL AND q.price_usd > 0
), m AS (SELECT coin_id, snapshot_date, median(price_usd) AS day_median FROM cur GROUP BY ALL)
SELECT c.source_file, c.line_no, c.coin_id, c.snapshot_date, c.price_usd, m.day_median,
       c.price_usd / m.day_median - 1 AS deviation
FROM cur c JOIN m USING (coin_id, snapshot_date)
WHERE abs(c.price_usd / m.day_median - 1) > 0.2
