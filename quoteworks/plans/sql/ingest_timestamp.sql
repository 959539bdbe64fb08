-- Fetch time as second-precision text and that text read back.
SELECT seq, fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS time_now,
       CAST(strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS parsed
FROM (SELECT DISTINCT ON (seq) seq, fetched_at FROM price_bars)
