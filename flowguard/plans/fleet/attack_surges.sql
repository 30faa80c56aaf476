-- uses: detections
WITH hourly AS (
    SELECT original_label, date_trunc('hour', event_time) AS hour_start, count(*) AS attacks,
           count(DISTINCT device_id) AS devices
    FROM detections
    WHERE status = 'ATTACK' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT own.original_label, own.hour_start, own.attacks,
       coalesce(sum(earlier.attacks), 0) / 24 AS baseline, own.devices
FROM hourly own LEFT JOIN hourly earlier
    ON earlier.original_label IS NOT DISTINCT FROM own.original_label
   AND earlier.hour_start >= own.hour_start - INTERVAL 24 HOURS AND earlier.hour_start < own.hour_start
GROUP BY own.original_label, own.hour_start, own.attacks, own.devices
HAVING own.attacks >= 10 AND 8 * own.attacks > coalesce(sum(earlier.attacks), 0)
