-- Sample standard deviation of daily log returns over the trailing 30 days.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, ret AS (
  SELECT d.coin_id, d.snapshot_date, ln(d.price_usd / p.price_usd) AS r
  FROM daily d JOIN daily p ON p.coin_id = d.coin_id AND p.snapshot_date = d.snapshot_date - 1
  WHERE d.price_usd > 0 AND p.price_usd > 0
), v AS (
  SELECT coin_id, snapshot_date,
         count(r) OVER w AS returns, stddev_samp(r) OVER w AS volatility
  FROM ret WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date
                        RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
)
SELECT coin_id, snapshot_date, CAST(returns AS BIGINT) AS returns, volatility FROM v WHERE returns >= 10
