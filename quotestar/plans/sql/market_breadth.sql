-- Coins that rose, fell, held or lack a 24-hour change per snapshot date.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS coins,
       CAST(count(*) FILTER (WHERE price_change_percentage_24h > 0) AS BIGINT) AS advancers,
       CAST(count(*) FILTER (WHERE price_change_percentage_24h < 0) AS BIGINT) AS decliners,
       CAST(count(*) FILTER (WHERE price_change_percentage_24h = 0) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE price_change_percentage_24h IS NULL) AS BIGINT) AS unknown
FROM daily GROUP BY snapshot_date
