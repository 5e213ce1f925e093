-- Every calendar day of each coin's span, with the latest price on or before it.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), priced AS (SELECT * FROM daily WHERE price_usd IS NOT NULL),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM priced GROUP BY coin_id
)
SELECT d.coin_id, d.date, p.price_usd, p.market_cap_usd, CAST(d.date - p.snapshot_date AS INTEGER) AS age_days
FROM days d ASOF JOIN priced p ON d.coin_id = p.coin_id AND d.date >= p.snapshot_date
