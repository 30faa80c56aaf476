-- uses: archived_records
SELECT min(log_id) AS log_id, arg_min(arrived_at, log_id) AS arrived_at, device_id, timestamp, label,
       count(DISTINCT log_id) AS deliveries, count(*) AS stored_rows
FROM records
GROUP BY device_id, timestamp, $fields
