-- uses: detections
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS detections,
       count(*) FILTER (status = 'ATTACK') AS attacks,
       count(DISTINCT device_id) FILTER (status = 'ATTACK') AS attacked_devices
FROM detections
WHERE event_time BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR
GROUP BY window_start
