-- uses: detections, archived_records
SELECT DISTINCT log_id, device_id, timestamp, arrived_at
FROM records
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND NOT EXISTS (
    FROM detections
    WHERE detections.device_id = records.device_id AND detections.timestamp = records.timestamp
      AND detections.arrived_at BETWEEN records.arrived_at AND records.arrived_at + INTERVAL 10 MINUTES
)
