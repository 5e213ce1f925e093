-- New dates of the stage with consecutive keys and calendar attributes.
WITH n AS (
  SELECT DISTINCT snapshot_date AS date FROM market_quotes
  WHERE snapshot_date IS NOT NULL AND snapshot_date NOT IN (SELECT date FROM date_dim)
)
SELECT CAST((SELECT coalesce(max(date_key), 0) FROM date_dim) + row_number() OVER (ORDER BY date) AS BIGINT) AS date_key,
       date, CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
       CAST(strftime(date, '%U') AS BIGINT) AS week, dayofweek(date) IN (0, 6) AS is_weekend
FROM n
