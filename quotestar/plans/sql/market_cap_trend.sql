-- Per asset and day: market cap, the day's total and the asset's share.
WITH day AS (
  SELECT * FROM snapshot_fact
  QUALIFY row_number() OVER (PARTITION BY asset_key, snapshot_date
                             ORDER BY insert_ts DESC NULLS LAST, market_cap_usd DESC NULLS LAST) = 1
), t AS (SELECT snapshot_date, sum(market_cap_usd) AS day_total FROM day GROUP BY snapshot_date)
SELECT asset_key, snapshot_date, market_cap_usd, day_total,
       CASE WHEN day_total <> 0 THEN market_cap_usd / day_total END AS share
FROM day JOIN t USING (snapshot_date)
