-- Fact rows with asset and calendar attributes.
SELECT f.snapshot_date, f.date_key, f.asset_key, a.coin_id, a.symbol, a.name, a.category,
       d.year, d.quarter, d.month, d.week, d.day_of_week, d.is_weekend,
       f.price_usd, f.price_change_percentage_24h, f.market_cap_usd, f.volume_24h_usd, f.market_cap_rank
FROM snapshot_fact f JOIN asset_dim a ON a.asset_key = f.asset_key
JOIN date_dim d ON d.date_key = f.date_key AND d.date = f.snapshot_date
