-- uses: detections
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER in_time > INTERVAL 5 MINUTES AS after_quiet
    FROM device_detections
    WHERE status = 'ATTACK' AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS attacks,
       count(DISTINCT original_label) AS label_count
FROM (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY device_id ORDER BY event_time) AS incident
    FROM marked
)
GROUP BY device_id, incident
