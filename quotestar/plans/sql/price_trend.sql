-- Per asset and day: price, previous observed price, percent change, 7-day mean.
WITH day AS (
  SELECT * FROM snapshot_fact
  QUALIFY row_number() OVER (PARTITION BY asset_key, snapshot_date
                             ORDER BY insert_ts DESC NULLS LAST, price_usd DESC NULLS LAST) = 1
)
SELECT asset_key, snapshot_date, price_usd,
       lag(snapshot_date) OVER o AS prev_date, lag(price_usd) OVER o AS prev_price,
       CASE WHEN lag(price_usd) OVER o <> 0
            THEN 100 * (price_usd - lag(price_usd) OVER o) / lag(price_usd) OVER o END AS pct_change,
       avg(price_usd) OVER (PARTITION BY asset_key ORDER BY snapshot_date
                            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS mean_7d
FROM day WINDOW o AS (PARTITION BY asset_key ORDER BY snapshot_date)
