-- uses: live_records
WITH objects AS (
    SELECT log_offset, device_id, '' AS prefix, doc::JSON AS object,
           ['timestamp', 'device_id', 'features'] AS declared
    FROM records
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT log_offset, device_id, 'features.', doc -> 'features', $field_list
    FROM records
    WHERE json_type(doc, '$.features') = 'OBJECT'
),
problems AS (
    SELECT DISTINCT log_offset, device_id, prefix || name AS path, 'unknown' AS problem
    FROM (SELECT *, unnest(json_keys(object)) AS name FROM objects)
    WHERE NOT list_contains(declared, name)
    UNION ALL
    SELECT log_offset, device_id, prefix || name, 'absent'
    FROM (SELECT *, json_keys(object) AS sent, unnest(declared) AS name FROM objects)
    WHERE NOT list_contains(sent, name)
    UNION ALL
    SELECT log_offset, device_id, 'features.' || feature, 'wrong_type'
    FROM (SELECT log_offset, device_id, doc, $each_number FROM records)
    WHERE value IS NULL AND json_type(doc, '$.features.' || feature) <> 'NULL'
    UNION ALL
    SELECT log_offset, device_id, 'features', 'wrong_type'
    FROM records
    WHERE json_type(doc, '$.features') NOT IN ('OBJECT', 'NULL')
)
SELECT path, problem, count(*) AS messages, count(DISTINCT device_id) AS devices,
       min(log_offset) AS first_offset
FROM problems
GROUP BY path, problem
