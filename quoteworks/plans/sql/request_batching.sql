-- Wanted coins per currency in (pos, id) order, cut into chunks of 25 comma-joined ids.
WITH coins AS (
  SELECT id, currency, min(pos) AS pos FROM watchlist WHERE kind = 'coin' GROUP BY id, currency
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY pos, id) - 1 AS n FROM coins
)
SELECT currency, CAST(n // 25 AS INTEGER) AS chunk, string_agg(id, ',' ORDER BY n) AS ids,
       CAST(count(*) AS INTEGER) AS n_ids
FROM numbered GROUP BY currency, n // 25
