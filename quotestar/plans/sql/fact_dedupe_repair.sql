-- One fact row per cell: latest insert, then greatest values.
SELECT * FROM snapshot_fact
QUALIFY row_number() OVER (PARTITION BY date_key, asset_key ORDER BY
  insert_ts DESC NULLS LAST, price_usd DESC NULLS LAST, market_cap_usd DESC NULLS LAST,
  volume_24h_usd DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST,
  market_cap_rank DESC NULLS LAST, snapshot_date DESC NULLS LAST) = 1
