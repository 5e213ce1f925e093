-- Per coin, year and Sunday week: total and mean volume and days observed.
WITH j AS (
  SELECT a.coin_id, f.snapshot_date, f.insert_ts, f.asset_key, f.volume_24h_usd, d.year, d.week
  FROM snapshot_fact f JOIN asset_dim a ON a.asset_key = f.asset_key JOIN date_dim d ON d.date_key = f.date_key
), day AS (
  SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
     ORDER BY insert_ts DESC NULLS LAST, asset_key ASC, volume_24h_usd DESC NULLS LAST) = 1
)
SELECT coin_id, year, week, sum(volume_24h_usd) AS total_volume, avg(volume_24h_usd) AS mean_volume,
       CAST(count(*) AS BIGINT) AS days_observed
FROM day GROUP BY coin_id, year, week
