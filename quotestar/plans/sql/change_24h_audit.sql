-- Copied 24-hour change against the change recomputed from consecutive days.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT d.coin_id, d.snapshot_date, p.price_usd AS prev_price, d.price_usd,
       d.price_change_percentage_24h AS reported_change,
       100 * (d.price_usd - p.price_usd) / p.price_usd AS computed_change,
       d.price_change_percentage_24h - 100 * (d.price_usd - p.price_usd) / p.price_usd AS difference
FROM daily d JOIN daily p ON p.coin_id = d.coin_id AND p.snapshot_date = d.snapshot_date - 1
WHERE d.price_usd IS NOT NULL AND p.price_usd > 0
