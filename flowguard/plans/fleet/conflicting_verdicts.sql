-- uses: detections, archived_records
WITH disputed AS (
    SELECT device_id, timestamp, count(*) AS detections,
           count(*) FILTER (status = 'ATTACK') AS attacks,
           arg_max(status, status_offset) AS last_status
    FROM device_detections
    WHERE timestamp IS NOT NULL
    GROUP BY device_id, timestamp
    HAVING attacks > 0 AND attacks < count(*)
),
contents AS (
    SELECT device_id, timestamp, count(*) AS different_logs
    FROM (SELECT DISTINCT device_id, timestamp, $fields FROM records)
    GROUP BY device_id, timestamp
)
SELECT disputed.*, coalesce(different_logs, 0) AS logs,
       CASE logs WHEN 0 THEN 'orphan' WHEN 1 THEN 'contradiction' ELSE 'ambiguous' END AS finding
FROM disputed LEFT JOIN contents USING (device_id, timestamp)
