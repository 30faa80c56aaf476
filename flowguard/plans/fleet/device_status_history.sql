-- uses: detections
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_time AS begins
    FROM device_detections
    WHERE event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time, status_offset)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER in_time AS period_no
    FROM marked
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time, status_offset)
)
SELECT device_id, period_no, status, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY period_no) AS valid_to,
       max(original_label) FILTER (begins) AS first_label, count(*) AS detections
FROM numbered
GROUP BY device_id, period_no, status
