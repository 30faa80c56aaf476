-- uses: detections
WITH top_labels AS (
    SELECT device_id, original_label AS top_label
    FROM device_detections
    WHERE status = 'ATTACK' AND original_label IS NOT NULL
    GROUP BY device_id, original_label
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, original_label) = 1
)
SELECT device_id, count(*) AS detections, count(*) FILTER (status = 'ATTACK') AS attacks,
       attacks / count(*) AS attack_share, min(event_time) AS first_seen, max(event_time) AS last_seen,
       max(event_time) FILTER (status = 'ATTACK') AS last_attack, top_label
FROM device_detections LEFT JOIN top_labels USING (device_id)
GROUP BY device_id, top_label
