-- Every entry of every usable coin response, with currency-prefixed metrics read as JSON numbers.
WITH r AS (
  SELECT request_id, currency, status, error, CASE WHEN json_valid(body) THEN body END AS body FROM coin_responses
), obj AS (
  SELECT * FROM r WHERE status IS NOT NULL AND status < 400 AND error IS NULL AND json_type(body) = 'OBJECT'
), entries AS (
  SELECT request_id, currency, body, unnest(json_keys(body)) AS entry FROM obj
), e AS (
  SELECT request_id, currency, entry, json_extract(body, '$."' || entry || '"') AS v FROM entries
), usable AS (
  SELECT DISTINCT request_id FROM e WHERE entry <> 'status' AND json_type(v) = 'OBJECT'
), m AS (
  SELECT e.request_id, currency, entry,
         CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$."' || currency || '"') END AS p,
         CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$."' || currency || '_market_cap"') END AS mc,
         CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$."' || currency || '_24h_change"') END AS ch
  FROM e JOIN usable USING (request_id)
)
SELECT request_id, currency, entry,
       CASE WHEN json_type(p) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(p AS DOUBLE) END AS price,
       CASE WHEN json_type(mc) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(mc AS DOUBLE) END AS market_cap,
       CASE WHEN json_type(ch) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(ch AS DOUBLE) END AS change_24h
FROM m
