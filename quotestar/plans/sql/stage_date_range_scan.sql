-- Raw rows of 2024-01-01 to 2024-06-30.
SELECT source_file, line_no, coin_id, symbol, name, price_usd, price_change_percentage_24h, market_cap_usd,
       volume_24h_usd, market_cap_rank, snapshot_date, landed_at
FROM market_quotes WHERE snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
