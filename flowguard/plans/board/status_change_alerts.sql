-- uses: detections
SELECT status_offset, device_id,
       lag(status) OVER (PARTITION BY device_id ORDER BY status_offset) AS previous_status,
       status, timestamp, original_label
FROM device_detections
QUALIFY status <> previous_status OR previous_status IS NULL AND status = 'ATTACK'
