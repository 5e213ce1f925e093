-- The highest asset and date keys, 0 for an empty dimension.
SELECT CAST(coalesce((SELECT max(asset_key) FROM asset_dim), 0) AS BIGINT) AS max_asset_key,
       CAST(coalesce((SELECT max(date_key) FROM date_dim), 0) AS BIGINT) AS max_date_key
