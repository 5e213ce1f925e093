-- Coins entering and leaving the daily top 10 against the previous snapshot date.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, top AS (
  SELECT snapshot_date, coin_id FROM daily
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
), dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM top)
)
SELECT d.snapshot_date, d.previous_date, t.coin_id, 'enter' AS change
FROM dates d JOIN top t ON t.snapshot_date = d.snapshot_date
WHERE d.previous_date IS NOT NULL
  AND t.coin_id NOT IN (SELECT coin_id FROM top p WHERE p.snapshot_date = d.previous_date)
UNION ALL
SELECT d.snapshot_date, d.previous_date, p.coin_id, 'exit' AS change
FROM dates d JOIN top p ON p.snapshot_date = d.previous_date
WHERE p.coin_id NOT IN (SELECT coin_id FROM top t WHERE t.snapshot_date = d.snapshot_date)
