-- uses: detections
SELECT status_offset, readable, device_id, timestamp, status, original_label, event_time
FROM verdict_messages
