-- uses: live_records, margins
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       count(*) - count(doc) AS unreadable, count(doc) - count(network_margin) AS incomplete,
       count(*) FILTER (network_margin > 0) AS flagged, count(*) FILTER (network_margin <= 0) AS passed,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM scored
GROUP BY hour_start
