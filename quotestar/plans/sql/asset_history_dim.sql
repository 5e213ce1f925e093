-- Periods in which each coin's symbol and name held.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM cur WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
), spelled AS (
  SELECT coin_id, snapshot_date, lower(trim(symbol)) AS symbol, trim(name) AS name FROM daily
  WHERE trim(symbol) <> '' AND trim(name) <> ''
), starts AS (
  SELECT * FROM spelled
  QUALIFY (symbol, name) IS DISTINCT FROM lag((symbol, name)) OVER (PARTITION BY coin_id ORDER BY snapshot_date)
)
SELECT coin_id, row_number() OVER w AS version, symbol, name, snapshot_date AS valid_from,
       CAST(lead(snapshot_date) OVER w - 1 AS DATE) AS valid_to
FROM starts WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date)
