-- uses: detections
WITH cards AS (
    SELECT device_id, status, status_offset, date_trunc('hour', arrived_at) AS hour
    FROM device_detections
    UNION ALL
    SELECT device_id, status, NULL, TIMESTAMP '-infinity' FROM device_states
),
shown AS (
    SELECT hour_start, device_id, first(status ORDER BY status_offset DESC NULLS LAST) AS status,
           bool_or(hour = hour_start) AS reported
    FROM (SELECT DISTINCT hour AS hour_start FROM cards WHERE isfinite(hour))
    JOIN cards ON hour <= hour_start
    GROUP BY hour_start, device_id
)
SELECT hour_start, count(*) AS known_devices, count(*) FILTER (status = 'ATTACK') AS attacked_devices,
       count(*) FILTER (reported) AS reporting_devices
FROM shown
GROUP BY hour_start
