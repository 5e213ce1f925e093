-- Board entries that differ between what was known at midnight and what is known now.
WITH versions AS (
  SELECT 'current' AS side, * FROM market_quotes
  UNION ALL
  SELECT 'published', * FROM market_quotes WHERE landed_at < snapshot_date + INTERVAL 1 DAY
), cur AS (
  SELECT DISTINCT * FROM versions
  QUALIFY landed_at = max(landed_at) OVER (PARTITION BY side, source_file)
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY side, coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), board AS (
  SELECT side, snapshot_date, coin_id, market_cap_usd AS cap, CAST(row_number() OVER (
           PARTITION BY side, snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS INTEGER) AS place
  FROM daily QUALIFY place <= 10
)
SELECT snapshot_date, coin_id, p.place AS published_position, c.place AS current_position,
       p.cap AS published_market_cap, c.cap AS current_market_cap
FROM (SELECT * FROM board WHERE side = 'published') p
FULL JOIN (SELECT * FROM board WHERE side = 'current') c USING (snapshot_date, coin_id)
WHERE p.place IS DISTINCT FROM c.place OR p.cap IS DISTINCT FROM c.cap
