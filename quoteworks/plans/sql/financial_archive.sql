-- Stock topic records decoded into typed quotes; numbers from JSON numbers or numeric text.
WITH t AS (
  SELECT "partition", "offset", TRY(decode(value)) AS txt FROM topic_records
  WHERE topic = 'financial_data' AND octet_length(value) > 0
), ok AS (
  SELECT "partition", "offset", CASE WHEN json_valid(txt) THEN txt END AS txt FROM t
  WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
), f AS (
  SELECT "partition", "offset",
         txt->>'$.symbol' AS symbol, txt->>'$.price' AS price, txt->>'$.volume' AS volume,
         txt->>'$.high_price' AS high_price, txt->>'$.percentage_change' AS percentage_change,
         txt->>'$.time_now' AS time_now
  FROM ok
)
SELECT symbol,
  CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
  CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(volume) AS DOUBLE)) THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
  CASE WHEN regexp_full_match(trim(high_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(high_price) AS DOUBLE)) THEN TRY_CAST(trim(high_price) AS DOUBLE) END AS high_price,
  CASE WHEN regexp_full_match(trim(percentage_change), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(percentage_change) AS DOUBLE)) THEN TRY_CAST(trim(percentage_change) AS DOUBLE) END AS percentage_change,
  time_now,
  CASE WHEN regexp_full_match(time_now, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(time_now AS TIMESTAMP) END AS ts,
  "partition", "offset"
FROM f
