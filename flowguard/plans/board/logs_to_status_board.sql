-- uses: live_records, margins
SELECT device_id, row_number() OVER (ORDER BY first_offset) AS card_no,
       log_offset, status, timestamp, original_label, lower(status) AS severity
FROM (
    SELECT *, min(log_offset) OVER (PARTITION BY device_id) AS first_offset
    FROM scored
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY device_id)
)
