-- Per snapshot date: rows, exact repeats, superseded rows and nulls.
WITH l AS (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file),
d AS (SELECT snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM market_quotes) GROUP BY snapshot_date)
SELECT q.snapshot_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS exact_repeats,
       CAST(count(*) FILTER (WHERE q.landed_at < l.m) AS BIGINT) AS superseded_rows,
       CAST(count(*) FILTER (WHERE coin_id IS NULL) AS BIGINT) AS null_coin_id,
       CAST(count(*) FILTER (WHERE price_usd IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE market_cap_usd IS NULL) AS BIGINT) AS null_market_cap,
       CAST(count(*) FILTER (WHERE volume_24h_usd IS NULL) AS BIGINT) AS null_volume,
       CAST(count(*) FILTER (WHERE market_cap_rank IS NULL) AS BIGINT) AS null_rank
FROM market_quotes q JOIN l ON l.source_file = q.source_file
JOIN d ON d.snapshot_date = q.snapshot_date
GROUP BY q.snapshot_date
