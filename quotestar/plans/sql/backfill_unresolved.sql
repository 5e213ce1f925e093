-- Back-filled daily rows (up to 2022-12-31) lacking an asset key, or with one but lacking a date key.
WITH latest AS (
  SELECT q.* FROM market_quotes q
  JOIN (SELECT source_file, max(landed_at) AS m FROM market_quotes GROUP BY source_file) l
    ON q.source_file = l.source_file AND q.landed_at = l.m
), daily AS (
  SELECT * FROM latest WHERE coin_id IS NOT NULL AND snapshot_date <= DATE '2022-12-31'
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_date
                             ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT coin_id, symbol, name, price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd,
       market_cap_rank, snapshot_date, 'asset' AS reason
FROM daily WHERE coin_id NOT IN (SELECT coin_id FROM asset_dim WHERE coin_id IS NOT NULL)
UNION ALL
SELECT coin_id, symbol, name, price_usd, price_change_percentage_24h, market_cap_usd, volume_24h_usd,
       market_cap_rank, snapshot_date, 'date' AS reason
FROM daily WHERE coin_id IN (SELECT coin_id FROM asset_dim)
  AND snapshot_date NOT IN (SELECT date FROM date_dim)
