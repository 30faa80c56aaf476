-- uses: archived_records, margins
SELECT log_id, arrived_at::DATE AS arrival_day, device_id, timestamp, network_margin AS margin,
       (network_margin > 0)::INTEGER AS prediction, status, original_label
FROM scored
WHERE copy_no = 1
