-- Records per topic, partition and key text, with share and rank within the topic.
WITH c AS (
  SELECT topic, "partition", CAST(key AS VARCHAR) AS key, count(*) AS n
  FROM topic_records GROUP BY ALL
)
SELECT topic, "partition", key, n, n / sum(n) OVER (PARTITION BY topic) AS share,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC NULLS LAST, "partition") AS INTEGER) AS rank
FROM c
