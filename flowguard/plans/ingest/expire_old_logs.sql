-- uses: archived_records
SELECT arrived_at::DATE AS arrival_day, device_id, label,
       if(arrived_at::DATE > (SELECT max(arrived_at::DATE) - 7 FROM records), 'detail', 'summary') AS tier,
       count(*) AS logs, sum(greatest(src_bytes, 0))::BIGINT AS src_bytes,
       sum(greatest(dst_bytes, 0))::BIGINT AS dst_bytes
FROM records
WHERE copy_no = 1
GROUP BY ALL
