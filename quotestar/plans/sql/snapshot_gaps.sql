-- Days in the raw zone's span without a page snapshot, with that day's watch rows.
WITH span AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM market_quotes),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
per AS (
  SELECT snapshot_date,
         count(*) FILTER (WHERE starts_with(source_file, 'raw/crypto_snapshot_')) AS pages,
         count(*) FILTER (WHERE NOT starts_with(source_file, 'raw/crypto_snapshot_')) AS watch
  FROM market_quotes GROUP BY snapshot_date
)
SELECT d AS missing_date, CAST(coalesce(watch, 0) AS BIGINT) AS watch_rows
FROM days LEFT JOIN per ON per.snapshot_date = days.d
WHERE coalesce(pages, 0) = 0
