-- uses: detections
SELECT DISTINCT device_id, timestamp, status, original_label FROM detections
