-- Primary quote per pair from its bars; fallback (latest usable response) only for pairs without bars.
WITH bars AS (
  SELECT DISTINCT ON (seq) * FROM price_bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id, symbol ORDER BY bar_ts DESC, seq DESC) AS rn
  FROM bars
), primary_q AS (
  SELECT l.poll_id, l.symbol, 'primary' AS source, l.close AS price,
         CASE WHEN isfinite(l.volume) THEN l.volume END AS volume, l.high AS high_price,
         (l.close - p.close) / NULLIF(p.close, 0) * 100 AS percentage_change,
         strftime(l.fetched_at, '%Y-%m-%d %H:%M:%S') AS time_now
  FROM ranked l LEFT JOIN ranked p ON p.poll_id = l.poll_id AND p.symbol = l.symbol AND p.rn = 2
  WHERE l.rn = 1
), gq AS (
  SELECT request_id, poll_id, symbol, fetched_at,
         json_extract(body, '$."Global Quote"') AS q
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM stock_responses)
  WHERE status = 200 AND json_type(body) = 'OBJECT'
), usable AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(q->>'$."05. price"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(q->>'$."05. price"') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(q->>'$."06. volume"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(q->>'$."06. volume"') AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(trim(q->>'$."03. high"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(q->>'$."03. high"') AS DOUBLE) END AS high_price,
    CASE WHEN regexp_full_match(trim(q->>'$."08. previous close"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(q->>'$."08. previous close"') AS DOUBLE) END AS prev_close
  FROM gq
  WHERE json_type(q) = 'OBJECT' AND len(json_keys(CASE WHEN json_type(q) = 'OBJECT' THEN q END)) > 0
), fallback_q AS (
  SELECT poll_id, symbol, 'fallback' AS source, price, volume, high_price,
         (price - prev_close) / NULLIF(prev_close, 0) * 100 AS percentage_change,
         strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS time_now
  FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, symbol ORDER BY fetched_at DESC, request_id DESC) AS rn FROM usable)
  WHERE rn = 1
)
SELECT * FROM primary_q
UNION ALL
SELECT f.* FROM fallback_q f
WHERE NOT EXISTS (SELECT 1 FROM primary_q p WHERE p.poll_id = f.poll_id AND p.symbol = f.symbol)
