-- Page rows whose copied rank differs from their market-cap position in the file.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
  WHERE starts_with(q.source_file, 'raw/crypto_snapshot_')
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_file
     ORDER BY market_cap_usd DESC NULLS LAST, coin_id ASC NULLS LAST, line_no) AS BIGINT) AS computed_rank
  FROM cur
)
SELECT source_file, line_no, coin_id, market_cap_rank, computed_rank FROM r
WHERE market_cap_rank IS NULL OR market_cap_rank <> computed_rank
