log_documents AS MATERIALIZED (
    SELECT log_offset, $arrived_at AS arrived_at, payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM log_messages)
),
records AS MATERIALIZED (
    SELECT log_offset AS row_id, *, doc ->> 'timestamp' AS timestamp,
           doc ->> 'device_id' AS device_id, $decoded_fields
    FROM log_documents
)
