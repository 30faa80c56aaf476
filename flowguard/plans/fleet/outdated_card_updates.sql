-- uses: detections
SELECT status_offset, device_id, status,
       lag(status_offset) OVER arrival AS replaced_offset, lag(status) OVER arrival AS replaced_status,
       epoch_us(lag(event_time) OVER arrival) - epoch_us(event_time) AS behind_micros,
       replaced_status = 'ATTACK' AND status <> 'ATTACK' AS hides_attack
FROM device_detections
WINDOW arrival AS (PARTITION BY device_id ORDER BY status_offset)
QUALIFY behind_micros > 0
