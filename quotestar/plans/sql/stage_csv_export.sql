-- Current raw rows after a CSV round trip: empty strings read back as null.
WITH cur AS (
  SELECT DISTINCT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
)
SELECT nullif(coin_id, '') AS coin_id, nullif(symbol, '') AS symbol, nullif(name, '') AS name, price_usd,
       price_change_percentage_24h, market_cap_usd, volume_24h_usd, market_cap_rank, snapshot_date
FROM cur
