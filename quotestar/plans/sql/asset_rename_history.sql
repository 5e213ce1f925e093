-- Every spelling of coins staged under two or more (symbol, name) spellings.
WITH s AS (
  SELECT coin_id, symbol, name, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         CAST(count(*) AS BIGINT) AS rows
  FROM market_quotes WHERE coin_id IS NOT NULL
  GROUP BY coin_id, symbol, name
)
SELECT * FROM s WHERE coin_id IN (SELECT coin_id FROM s GROUP BY coin_id HAVING count(*) >= 2)
