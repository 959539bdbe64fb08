-- Backend answer per envelope: 200 for an object with topic and data, routed by exact topic.
WITH j AS (
  SELECT request_id, received_at,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj, body
  FROM envelopes
), k AS (
  SELECT *,
    is_obj AND list_contains(json_keys(CASE WHEN is_obj THEN body END), 'topic') AS has_topic,
    is_obj AND list_contains(json_keys(CASE WHEN is_obj THEN body END), 'data') AS has_data,
    CASE WHEN json_type(CASE WHEN is_obj THEN body END, '$.topic') = 'VARCHAR' THEN (CASE WHEN is_obj THEN body END)->>'$.topic' END AS topic
  FROM j
)
SELECT request_id, received_at,
       CASE WHEN has_topic AND has_data THEN 200 ELSE 400 END AS status,
       CASE WHEN has_topic AND has_data THEN
            CASE WHEN topic = 'financial' THEN 'financial_data' WHEN topic = 'crypto' THEN 'crypto_data' END
       END AS feed,
       CASE WHEN NOT coalesce(is_obj, false) THEN 'not_json_object'
            WHEN NOT has_topic AND NOT has_data THEN 'missing_topic_and_data'
            WHEN NOT has_topic THEN 'missing_topic'
            WHEN NOT has_data THEN 'missing_data'
            WHEN topic IS DISTINCT FROM 'financial' AND topic IS DISTINCT FROM 'crypto' THEN 'unknown_topic'
       END AS reason
FROM k
