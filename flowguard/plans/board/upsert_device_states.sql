-- uses: detections
SELECT device_id, status, timestamp, original_label, status_offset,
       if(device_id IN (SELECT device_id FROM device_states), 'updated', 'inserted') AS outcome
FROM device_detections
QUALIFY status_offset = max(status_offset) OVER (PARTITION BY device_id)
UNION ALL
SELECT device_id, status, timestamp, original_label, NULL, 'kept'
FROM device_states ANTI JOIN device_detections USING (device_id)
