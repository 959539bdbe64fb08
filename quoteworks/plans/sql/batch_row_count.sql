-- Records per topic and UTC hour of the record timestamp.
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS batch_start,
       count(*) AS n_records
FROM topic_records
GROUP BY ALL
