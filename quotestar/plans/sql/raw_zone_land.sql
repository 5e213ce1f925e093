-- Landed twice, each date still holds one file with its top-10 rows.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), kept AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) <= 10
)
SELECT snapshot_date AS dt, CAST(count(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS files FROM kept GROUP BY snapshot_date
