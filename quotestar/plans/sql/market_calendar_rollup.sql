-- Totals of the star per calendar period, from one row per coin and day.
WITH daily AS (
  SELECT a.coin_id, f.* FROM snapshot_fact f JOIN asset_dim a USING (asset_key)
  QUALIFY row_number() OVER (PARTITION BY a.coin_id, f.snapshot_date ORDER BY f.insert_ts DESC NULLS LAST,
            f.asset_key, f.market_cap_usd DESC NULLS LAST, f.volume_24h_usd DESC NULLS LAST) = 1
), periods AS (
  SELECT 'all' AS level, CAST(NULL AS DATE) AS period_start, * FROM daily
  UNION ALL SELECT 'month', CAST(date_trunc('month', snapshot_date) AS DATE), * FROM daily
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', snapshot_date) AS DATE), * FROM daily
  UNION ALL SELECT 'year', CAST(date_trunc('year', snapshot_date) AS DATE), * FROM daily
), dates AS (
  SELECT level, period_start, snapshot_date, sum(market_cap_usd) AS cap FROM periods GROUP BY ALL
), caps AS (SELECT level, period_start, avg(cap) AS mean_market_cap FROM dates GROUP BY ALL)
SELECT p.level, p.period_start, count(DISTINCT snapshot_date) AS days, count(DISTINCT coin_id) AS coins,
       any_value(mean_market_cap) AS mean_market_cap, sum(volume_24h_usd) AS total_volume
FROM periods p JOIN caps c ON p.level = c.level AND p.period_start IS NOT DISTINCT FROM c.period_start
GROUP BY p.level, p.period_start
