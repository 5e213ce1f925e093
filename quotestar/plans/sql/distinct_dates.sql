-- Each staged snapshot date with its rows.
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows FROM market_quotes GROUP BY snapshot_date
