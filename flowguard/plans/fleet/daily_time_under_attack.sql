-- uses: detections
WITH stretches AS (
    SELECT device_id, status, arrived_at AS since,
           coalesce(lead(arrived_at) OVER (PARTITION BY device_id ORDER BY arrived_at, status_offset),
                    (SELECT max(arrived_at) FROM verdict_messages)) AS until
    FROM device_detections
)
SELECT device_id, midnight::DATE AS board_day,
       sum(epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(since, midnight)))::BIGINT
           AS attack_micros
FROM (
    SELECT *, unnest(generate_series(since::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM stretches
    WHERE status = 'ATTACK'
)
GROUP BY device_id, board_day
HAVING attack_micros > 0
