-- Each staged coin with its first-seen date and first spelling (nulls last).
SELECT coin_id, snapshot_date AS first_seen, symbol, name FROM market_quotes
WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date, symbol NULLS LAST, name NULLS LAST) = 1
