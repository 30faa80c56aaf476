-- uses: detections, archived_records, margins
SELECT device_id, timestamp, status, original_label, 'live' AS origin
FROM device_detections
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY status_offset DESC) = 1
UNION ALL
SELECT device_id, timestamp, status, original_label, 'backfill'
FROM scored ANTI JOIN detections USING (device_id, timestamp)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY log_id) = 1
