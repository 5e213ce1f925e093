-- Chained index: change in market cap of the coins on the previous date's board.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), board AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
), dates AS (
  SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
  FROM (SELECT DISTINCT snapshot_date FROM board)
), moves AS (
  SELECT d, any_value(p) AS p, count(n.coin_id) AS k,
         sum(n.market_cap_usd) / sum(b.market_cap_usd) FILTER (WHERE n.coin_id IS NOT NULL) AS change
  FROM dates LEFT JOIN board b ON b.snapshot_date = p AND b.market_cap_usd > 0
  LEFT JOIN daily n ON n.snapshot_date = d AND n.coin_id = b.coin_id AND n.market_cap_usd > 0
  GROUP BY d
)
SELECT d AS snapshot_date, CASE WHEN p IS NOT NULL THEN k END AS constituents,
       100 * product(coalesce(change, 1)) OVER (ORDER BY d) AS index_level
FROM moves
