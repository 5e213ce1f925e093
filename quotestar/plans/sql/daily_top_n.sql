-- Ten largest coins per snapshot date from one current observation per coin and day.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date
                               ORDER BY market_cap_usd DESC NULLS LAST, coin_id ASC) AS position
  FROM daily
)
SELECT snapshot_date, CAST(position AS INTEGER) AS position, coin_id, market_cap_usd, price_usd, market_cap_rank
FROM ranked WHERE position <= 10
