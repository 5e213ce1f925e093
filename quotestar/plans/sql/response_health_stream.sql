-- Per fetch hour and currency: responses, errors, unusable and empty bodies, listed objects.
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
)
, bad AS (SELECT DISTINCT response_id FROM typed WHERE NOT ok)
, classified AS (
  SELECT r.response_id, time_bucket(INTERVAL 1 HOUR, r.fetched_at) AS hour, lower(trim(r.vs_currency, ' ')) AS currency,
         r.status,
         r.status = 200 AND p.els IS NOT NULL AND r.response_id NOT IN (SELECT response_id FROM bad) AS usable,
         coalesce(len(p.els), 0) AS n
  FROM r JOIN p ON p.response_id = r.response_id
)
SELECT hour, currency, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status = 200 AND NOT usable) AS BIGINT) AS unusable,
       CAST(count(*) FILTER (WHERE usable AND n = 0) AS BIGINT) AS empty,
       CAST(coalesce(sum(n) FILTER (WHERE usable), 0) AS BIGINT) AS objects
FROM classified GROUP BY hour, currency
