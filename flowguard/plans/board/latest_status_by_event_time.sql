-- uses: detections
SELECT device_id, status_offset, status, original_label, event_time
FROM device_detections
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_time DESC NULLS LAST, status_offset DESC
) = 1
