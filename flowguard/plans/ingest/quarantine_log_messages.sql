-- uses: live_records
WITH missing AS (
    SELECT row_id, string_agg(feature, ',' ORDER BY list_position($field_list, feature)) AS names
    FROM (SELECT row_id, $each_number FROM records)
    WHERE value IS NULL OR NOT isfinite(value)
    GROUP BY row_id
)
SELECT log_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN coalesce(device_id, '') = '' THEN 'no_device'
            WHEN $event_time IS NULL THEN 'no_event_time'
            WHEN names IS NOT NULL THEN 'incomplete'
       END AS reason,
       CASE WHEN reason = 'incomplete' THEN names END AS missing_features,
       payload
FROM records LEFT JOIN missing USING (row_id)
WHERE reason IS NOT NULL
