-- Records of both topics that are not UTF-8 text of a JSON object.
WITH t AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS txt FROM topic_records
  WHERE topic IN ('financial_data', 'crypto_data')
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS reason,
       txt AS raw
FROM t
WHERE value IS NULL OR octet_length(value) = 0 OR txt IS NULL
   OR NOT coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false)
