-- Last close of each fetch against the bar before it, in (bar_ts, seq) order.
WITH bars AS (
  SELECT DISTINCT ON (seq) * FROM price_bars
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id, symbol ORDER BY bar_ts DESC, seq DESC) AS rn
  FROM bars
)
SELECT l.poll_id, l.symbol, p.close AS prev_close, l.close AS last_close,
       (l.close - p.close) / NULLIF(p.close, 0) * 100 AS pct_change
FROM ranked l LEFT JOIN ranked p
  ON p.poll_id = l.poll_id AND p.symbol = l.symbol AND p.rn = 2
WHERE l.rn = 1
