-- Calendar attributes of every staged and existing dimension date.
WITH d AS (SELECT snapshot_date AS date FROM market_quotes UNION SELECT date FROM date_dim)
SELECT date, CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week, CAST(strftime(date, '%U') AS BIGINT) AS week,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM d
