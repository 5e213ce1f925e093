-- Market responses that cannot be loaded, with status and the first reason that applies.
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
, reasons AS (
  SELECT r.response_id, r.fetched_at, lower(trim(r.vs_currency, ' ')) AS currency, r.status,
         CASE WHEN r.status <> 200 THEN 'status'
              WHEN r.body IS NULL THEN 'no_body'
              WHEN p.els IS NULL THEN 'not_array'
              WHEN r.response_id IN (SELECT response_id FROM bad) THEN 'bad_element' END AS reason
  FROM r JOIN p ON p.response_id = r.response_id
)
SELECT * FROM reasons WHERE reason IS NOT NULL
