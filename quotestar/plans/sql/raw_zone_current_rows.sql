-- Each file's latest landed copy, each exact repeat once.
SELECT DISTINCT q.source_file, q.line_no, q.coin_id, q.symbol, q.name, q.price_usd,
       q.price_change_percentage_24h, q.market_cap_usd, q.volume_24h_usd, q.market_cap_rank,
       q.snapshot_date, q.landed_at
FROM market_quotes q
JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
  ON q.source_file = l.source_file AND q.landed_at = l.m
