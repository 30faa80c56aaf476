-- uses: live_records
SELECT log_offset, timestamp, device_id, $fields FROM records
