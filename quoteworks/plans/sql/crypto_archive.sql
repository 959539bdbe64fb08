-- Coin topic records decoded into typed coin quotes; the coin falls back to 'symbol', then the key.
WITH t AS (
  SELECT topic, "partition", "offset", "timestamp", key, TRY(decode(value)) AS raw_text FROM topic_records
  WHERE topic IN ('financial_data', 'crypto_data') AND octet_length(value) > 0
), ok AS (
  SELECT * REPLACE (CASE WHEN json_valid(raw_text) THEN raw_text END AS raw_text) FROM t
), f AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         raw_text->>'$.symbol' AS symbol, raw_text->>'$.coin' AS coin,
         raw_text->>'$.price' AS price, raw_text->>'$.volume' AS volume,
         raw_text->>'$.high_price' AS high_price, raw_text->>'$.percentage_change' AS percentage_change,
         raw_text->>'$.market_cap' AS market_cap, raw_text->>'$."24h_change"' AS change_24h,
         raw_text->>'$.time_now' AS time_now
  FROM ok WHERE json_type(raw_text) = 'OBJECT'
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN topic = 'financial_data' THEN symbol
         ELSE coalesce(coin, symbol, nullif(TRY(decode(key)), '')) END AS instrument,
    CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(volume) AS DOUBLE)) THEN TRY_CAST(trim(volume) AS DOUBLE) END AS volume,
    CASE WHEN topic = 'financial_data' THEN CASE WHEN regexp_full_match(trim(high_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(high_price) AS DOUBLE)) THEN TRY_CAST(trim(high_price) AS DOUBLE) END END AS high_price,
    CASE WHEN topic = 'financial_data' THEN CASE WHEN regexp_full_match(trim(percentage_change), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(percentage_change) AS DOUBLE)) THEN TRY_CAST(trim(percentage_change) AS DOUBLE) END END AS percentage_change,
    CASE WHEN topic = 'crypto_data' THEN CASE WHEN regexp_full_match(trim(market_cap), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(market_cap) AS DOUBLE)) THEN TRY_CAST(trim(market_cap) AS DOUBLE) END END AS market_cap,
    CASE WHEN topic = 'crypto_data' THEN CASE WHEN regexp_full_match(trim(change_24h), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(trim(change_24h) AS DOUBLE)) THEN TRY_CAST(trim(change_24h) AS DOUBLE) END END AS change_24h,
    time_now,
    CASE WHEN regexp_full_match(time_now, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(time_now AS TIMESTAMP) END AS ts
  FROM f
), dedup AS (
  SELECT *, count(*) OVER w AS copies,
         row_number() OVER (w ORDER BY "timestamp", "partition", "offset") AS rn
  FROM decoded
  WINDOW w AS (PARTITION BY topic, instrument, price, volume, high_price, percentage_change,
                            market_cap, change_24h, time_now)
)
SELECT instrument AS coin, price, market_cap, change_24h AS "24h_change", volume, time_now, ts, "partition", "offset"
FROM decoded WHERE topic = 'crypto_data'
