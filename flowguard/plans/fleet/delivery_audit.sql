-- uses: detections
SELECT device_id, timestamp, coalesce(sent, 0) AS logs, coalesce(answered, 0) AS detections,
       CASE WHEN sent IS NULL THEN 'orphan'
            WHEN coalesce(answered, 0) < sent THEN 'lost'
            ELSE 'repeated'
       END AS finding
FROM (SELECT device_id, timestamp, count(DISTINCT log_id) AS sent FROM device_logs GROUP BY ALL)
FULL JOIN (SELECT device_id, timestamp, count(*) AS answered FROM detections GROUP BY ALL)
    USING (device_id, timestamp)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND sent IS DISTINCT FROM answered
