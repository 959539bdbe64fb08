-- Last bar per (poll_id, symbol): greatest bar_ts, then greatest seq; copies share a seq.
WITH bars AS (
  SELECT DISTINCT ON (seq) * FROM price_bars
)
SELECT poll_id, symbol, seq, bar_ts, close, high, volume, n_bars
FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id, symbol ORDER BY bar_ts DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY poll_id, symbol) AS n_bars
  FROM bars
) WHERE rn = 1
