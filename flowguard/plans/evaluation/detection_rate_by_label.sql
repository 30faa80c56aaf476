-- uses: detections
SELECT original_label, count(*) AS detections, count(*) FILTER (status = 'ATTACK') AS flagged,
       flagged / count(*) AS flagged_share, count(DISTINCT device_id) AS devices,
       devices - count(DISTINCT device_id) FILTER (status = 'ATTACK') AS unflagged_devices
FROM detections
GROUP BY original_label
