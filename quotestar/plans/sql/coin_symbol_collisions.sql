-- Symbols (trimmed of spaces, lower-cased) used by two or more coins.
WITH p AS (
  SELECT DISTINCT lower(trim(symbol, ' ')) AS symbol_key, coin_id
  FROM market_quotes WHERE coin_id IS NOT NULL AND symbol IS NOT NULL
)
SELECT symbol_key, list_sort(list(coin_id)) AS coins, CAST(count(*) AS BIGINT) AS coin_count
FROM p GROUP BY symbol_key HAVING count(*) >= 2
