-- Largest fall from a running peak price per coin, with peak and trough dates.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, p AS (
  SELECT coin_id, snapshot_date, price_usd,
         max(price_usd) OVER (PARTITION BY coin_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM daily WHERE price_usd > 0
), dd AS (SELECT *, 1 - price_usd / peak AS d FROM p),
worst AS (
  SELECT coin_id, CAST(count(*) AS BIGINT) AS days, max(d) AS max_drawdown,
         arg_min(snapshot_date, (-d, snapshot_date)) AS trough_date,
         arg_min(peak, (-d, snapshot_date)) AS peak_value
  FROM dd GROUP BY coin_id
)
SELECT w.coin_id, w.days, w.max_drawdown,
       (SELECT min(x.snapshot_date) FROM p x WHERE x.coin_id = w.coin_id AND x.snapshot_date <= w.trough_date
          AND x.price_usd = w.peak_value) AS peak_date,
       w.trough_date
FROM worst w
