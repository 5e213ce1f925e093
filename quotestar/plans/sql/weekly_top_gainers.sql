-- Five coins per Sunday-based week with the greatest first-to-last-day return.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, w AS (
  SELECT coin_id, CAST(year(snapshot_date) AS INTEGER) AS year,
         CAST((dayofyear(snapshot_date) + 7 - (dayofweek(snapshot_date) + 1)) // 7 AS INTEGER) AS week,
         snapshot_date, price_usd
  FROM daily WHERE price_usd > 0
), r AS (
  SELECT coin_id, year, week, arg_max(price_usd, snapshot_date) / arg_min(price_usd, snapshot_date) - 1 AS weekly_return
  FROM w GROUP BY coin_id, year, week HAVING count(*) >= 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, week ORDER BY weekly_return DESC, coin_id) AS position FROM r
)
SELECT year, week, CAST(position AS INTEGER) AS position, coin_id, weekly_return FROM ranked WHERE position <= 5
