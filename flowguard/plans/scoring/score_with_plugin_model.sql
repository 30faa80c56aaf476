-- uses: live_records, margins
SELECT log_offset, (network_margin > 0)::INTEGER AS prediction,
       device_id, timestamp, status, original_label
FROM scored
