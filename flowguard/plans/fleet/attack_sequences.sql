-- uses: detections
SELECT first_label, next_label, count(*) AS occurrences, count(DISTINCT device_id) AS devices,
       avg(gap) AS mean_gap_micros
FROM (
    SELECT device_id, lag(original_label) OVER in_time AS first_label, original_label AS next_label,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time) AS gap
    FROM device_detections
    WHERE status = 'ATTACK' AND event_time IS NOT NULL AND original_label NOT IN ('normal', 'N/A')
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time, status_offset)
)
WHERE first_label <> next_label AND gap <= 3_600_000_000
GROUP BY first_label, next_label
