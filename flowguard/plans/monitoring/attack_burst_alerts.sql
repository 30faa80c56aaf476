-- uses: live_records, margins
SELECT device_id, window_start, count(*) AS messages,
       count(*) FILTER (network_margin > 0) AS attacks, max(network_margin) AS max_margin
FROM (
    SELECT device_id, network_margin,
           time_bucket(INTERVAL 5 MINUTES, $event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM scored
)
WHERE device_id IS NOT NULL AND window_start IS NOT NULL
GROUP BY device_id, window_start
HAVING attacks >= 5
