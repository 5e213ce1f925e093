-- Files landed more than once, with lines changed between the last two copies.
WITH copies AS (
  SELECT DISTINCT source_file, landed_at FROM market_quotes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) AS r FROM copies
), summary AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS copies, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM copies GROUP BY source_file HAVING count(*) >= 2
), lines AS (
  SELECT DISTINCT q.*, k.r FROM market_quotes q
  JOIN ranked k ON k.source_file = q.source_file AND k.landed_at = q.landed_at AND k.r <= 2
), a AS (SELECT * FROM lines WHERE r = 1), b AS (SELECT * FROM lines WHERE r = 2),
changed AS (
  SELECT coalesce(a.source_file, b.source_file) AS source_file, count(*) AS n
  FROM a FULL OUTER JOIN b ON a.source_file = b.source_file AND a.line_no = b.line_no
  WHERE a.line_no IS NULL OR b.line_no IS NULL
     OR a.coin_id IS DISTINCT FROM b.coin_id OR a.symbol IS DISTINCT FROM b.symbol
     OR a.name IS DISTINCT FROM b.name OR a.price_usd IS DISTINCT FROM b.price_usd
     OR a.price_change_percentage_24h IS DISTINCT FROM b.price_change_percentage_24h
     OR a.market_cap_usd IS DISTINCT FROM b.market_cap_usd
     OR a.volume_24h_usd IS DISTINCT FROM b.volume_24h_usd
     OR a.market_cap_rank IS DISTINCT FROM b.market_cap_rank
     OR a.snapshot_date IS DISTINCT FROM b.snapshot_date
  GROUP BY 1
)
SELECT s.*, CAST(coalesce(c.n, 0) AS BIGINT) AS changed_lines
FROM summary s LEFT JOIN changed c ON c.source_file = s.source_file
