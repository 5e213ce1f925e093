-- The fact after replacing back-filled dates (up to 2022-12-31) with raw-zone rows.
WITH latest AS (
  SELECT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM latest WHERE coin_id IS NOT NULL AND snapshot_date <= DATE '2022-12-31'
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT date_key, asset_key, price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd,
       market_cap_rank, snapshot_date
FROM snapshot_fact WHERE snapshot_date NOT IN (SELECT snapshot_date FROM daily)
UNION ALL
SELECT d.date_key, a.asset_key, k.price_usd, k.price_change_percentage_24h, k.market_cap_usd,
       k.volume_24h_usd, k.market_cap_rank, k.snapshot_date
FROM daily k JOIN asset_dim a ON a.coin_id = k.coin_id JOIN date_dim d ON d.date = k.snapshot_date
