-- uses: detections
WITH cards AS (
    SELECT device_id, max(arrived_at) AS last_arrival, arg_max(status, status_offset) AS shown_status,
           (SELECT epoch_us(max(arrived_at)) FROM verdict_messages) - epoch_us(max(arrived_at)) AS silence
    FROM device_detections
    GROUP BY device_id
)
SELECT device_id, last_arrival, silence // 3_600_000_000 AS silent_hours, shown_status
FROM cards
WHERE silence > 72 * 3_600_000_000
UNION ALL
SELECT device_id, NULL, NULL, status FROM device_states ANTI JOIN cards USING (device_id)
