-- One row per element of every usable market response: status 200, a JSON array of
-- objects whose known keys carry their JSON types (strings, numbers, integer rank).
WITH r AS (SELECT DISTINCT ON (response_id) * FROM market_responses),
p AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_extract(body, '$[*]') END AS els
  FROM r
), e AS (
  SELECT response_id, fetched_at, vs_currency, unnest(els) AS el, generate_subscripts(els, 1) AS position
  FROM p WHERE els IS NOT NULL
), typed AS (
  SELECT *, json_type(el) = 'OBJECT'
        AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.symbol') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true)
        AND coalesce(json_type(el, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.price_change_percentage_24h') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.market_cap') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.total_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
        AND coalesce(json_type(el, '$.market_cap_rank') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AS ok
  FROM e
), usable AS (SELECT response_id FROM typed GROUP BY response_id HAVING bool_and(ok))
SELECT t.response_id, CAST(t.position AS INTEGER) AS position, lower(trim(t.vs_currency, ' ')) AS vs_currency,
       t.fetched_at, json_extract_string(t.el, '$.id') AS coin_id, json_extract_string(t.el, '$.symbol') AS symbol,
       json_extract_string(t.el, '$.name') AS name,
       CAST(json_extract(t.el, '$.current_price') AS DOUBLE) AS price_usd,
       CAST(json_extract(t.el, '$.price_change_percentage_24h') AS DOUBLE) AS price_change_percentage_24h,
       CAST(json_extract(t.el, '$.market_cap') AS DOUBLE) AS market_cap_usd,
       CAST(json_extract(t.el, '$.total_volume') AS DOUBLE) AS volume_24h_usd,
       CAST(json_extract(t.el, '$.market_cap_rank') AS BIGINT) AS market_cap_rank,
       CAST(t.fetched_at AS DATE) AS snapshot_date
FROM typed t JOIN usable u ON u.response_id = t.response_id
