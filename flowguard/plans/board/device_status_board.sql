-- uses: detections
SELECT device_id, row_number() OVER (ORDER BY first_offset) AS card_no,
       status_offset, status, timestamp, original_label, lower(status) AS severity,
       coalesce(strftime(event_time, '%-m/%-d/%Y, %-I:%M:%S %p'), 'Invalid Date') AS time_text
FROM (
    SELECT *, min(status_offset) OVER (PARTITION BY device_id) AS first_offset
    FROM detections
    QUALIFY status_offset = max(status_offset) OVER (PARTITION BY device_id)
)
