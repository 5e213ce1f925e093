-- Exponentially weighted moving average (alpha 0.1) of each coin's daily price.
WITH RECURSIVE cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, s AS (
  SELECT coin_id, snapshot_date, price_usd,
         row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS i
  FROM daily WHERE price_usd IS NOT NULL
), rec AS (
  SELECT coin_id, snapshot_date, price_usd, i, price_usd AS ewma FROM s WHERE i = 1
  UNION ALL
  SELECT s.coin_id, s.snapshot_date, s.price_usd, s.i, 0.1 * s.price_usd + 0.9 * rec.ewma
  FROM s JOIN rec ON s.coin_id = rec.coin_id AND s.i = rec.i + 1
)
SELECT coin_id, snapshot_date, price_usd, ewma FROM rec
