-- Five coins per date whose copied rank improved most since the previous day.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
, moves AS (
  SELECT d.snapshot_date, d.coin_id, p.market_cap_rank AS previous_rank, d.market_cap_rank,
         p.market_cap_rank - d.market_cap_rank AS move
  FROM daily d JOIN daily p ON p.coin_id = d.coin_id AND p.snapshot_date = d.snapshot_date - 1
  WHERE d.market_cap_rank IS NOT NULL AND p.market_cap_rank IS NOT NULL
    AND p.market_cap_rank - d.market_cap_rank > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY move DESC, coin_id) AS position FROM moves
)
SELECT snapshot_date, CAST(position AS INTEGER) AS position, coin_id, previous_rank, market_cap_rank, move
FROM ranked WHERE position <= 5
