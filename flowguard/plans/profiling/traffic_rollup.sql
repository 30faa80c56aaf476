-- uses: archived_records, margins
SELECT (3 - bit_count(grouping(protocol_type, service, flag)))::INTEGER AS depth,
       protocol_type, service, flag, count(*) AS logs, count(DISTINCT device_id) AS devices,
       count(*) FILTER (linear_margin > 0) AS flagged,
       coalesce(sum(src_bytes) FILTER (src_bytes >= 0), 0)::BIGINT AS src_bytes,
       coalesce(sum(dst_bytes) FILTER (dst_bytes >= 0), 0)::BIGINT AS dst_bytes
FROM scored
WHERE copy_no = 1
GROUP BY ROLLUP (protocol_type, service, flag)
