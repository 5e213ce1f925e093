-- Per asset and month: open, high, low, close, mean price, mean volume, days.
WITH day AS (
  SELECT * FROM snapshot_fact
  QUALIFY row_number() OVER (PARTITION BY asset_key, snapshot_date
                             ORDER BY insert_ts DESC NULLS LAST, price_usd DESC NULLS LAST) = 1
)
SELECT asset_key, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
       arg_min(price_usd, snapshot_date) FILTER (WHERE price_usd IS NOT NULL) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       arg_max(price_usd, snapshot_date) FILTER (WHERE price_usd IS NOT NULL) AS close_price,
       avg(price_usd) AS mean_price, avg(volume_24h_usd) AS mean_volume
FROM day GROUP BY ALL
