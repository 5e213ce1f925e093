-- Current prices, corrected where they are 10 or 100 times too high or low for the coin's week.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), priced AS (
  SELECT coin_id, snapshot_date, price_usd FROM cur WHERE coin_id IS NOT NULL AND price_usd > 0
), typical AS (
  SELECT d.coin_id, d.snapshot_date, median(p.price_usd) AS typical
  FROM (SELECT DISTINCT coin_id, snapshot_date FROM priced) d
  JOIN priced p ON p.coin_id = d.coin_id
   AND p.snapshot_date BETWEEN d.snapshot_date - 3 AND d.snapshot_date + 3
  GROUP BY ALL HAVING count(*) >= 3
), judged AS (
  SELECT cur.*, CASE
    WHEN NOT cur.price_usd > 0 THEN NULL
    WHEN cur.price_usd / (typical * 0.01) BETWEEN 0.5 AND 2 THEN 0.01
    WHEN cur.price_usd / (typical * 0.1) BETWEEN 0.5 AND 2 THEN 0.1
    WHEN cur.price_usd / (typical * 10) BETWEEN 0.5 AND 2 THEN 10
    WHEN cur.price_usd / (typical * 100) BETWEEN 0.5 AND 2 THEN 100 END::DOUBLE AS factor
  FROM cur LEFT JOIN typical USING (coin_id, snapshot_date)
)
SELECT source_file, line_no, coin_id, snapshot_date, price_usd, factor,
       price_usd / coalesce(factor, 1) AS repaired_price
FROM judged
