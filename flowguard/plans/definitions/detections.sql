verdict_documents AS MATERIALIZED (
    SELECT status_offset, $arrived_at AS arrived_at,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM status_messages)
),
verdict_fields AS MATERIALIZED (
    SELECT status_offset, arrived_at, doc IS NOT NULL AS readable,
           doc ->> 'device_id' AS device_id, doc ->> 'timestamp' AS timestamp,
           doc ->> 'status' AS status, doc ->> 'original_label' AS original_label
    FROM verdict_documents
),
verdict_messages AS (SELECT *, $event_time AS event_time FROM verdict_fields),
detections AS (SELECT * FROM verdict_messages WHERE status IS NOT NULL),
device_detections AS (SELECT * FROM detections WHERE device_id IS NOT NULL)
