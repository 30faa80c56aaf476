-- uses: detections, archived_records
WITH answered AS (
    SELECT device_id, $event_time AS event_time, arrived_at AS log_at,
           (SELECT min(alarm.arrived_at)
            FROM detections alarm
            WHERE alarm.status = 'ATTACK' AND alarm.device_id = log.device_id
              AND alarm.timestamp = log.timestamp AND alarm.arrived_at >= log.arrived_at) AS alarm_at
    FROM records log
    WHERE label <> 'normal'
),
attacks AS (
    SELECT *, event_time - lag(event_time) OVER in_time > INTERVAL 5 MINUTES AS after_quiet
    FROM answered
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       min(log_at) AS first_log_at, min(alarm_at) AS detected_at,
       epoch_us(detected_at) - epoch_us(first_log_at) AS delay_micros
FROM (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY device_id ORDER BY event_time) AS episode
    FROM attacks
)
GROUP BY device_id, episode
