-- Rows, rows landed over 48 hours after the day began, and the greatest delay.
WITH d AS (
  SELECT snapshot_date,
         (epoch_us(landed_at) - CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000)
           / 3600000000.0 AS delay
  FROM market_quotes
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 48) AS BIGINT) AS late_rows, max(delay) AS max_delay_hours
FROM d GROUP BY snapshot_date
