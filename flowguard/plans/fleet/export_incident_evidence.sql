-- uses: detections, archived_records
WITH attacks AS (
    SELECT device_id, event_time,
           event_time - lag(event_time) OVER in_time > INTERVAL 5 MINUTES AS after_quiet
    FROM device_detections
    WHERE status = 'ATTACK' AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY event_time)
),
incidents AS (
    SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at
    FROM (
        SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY device_id ORDER BY event_time) AS n
        FROM attacks
    )
    GROUP BY device_id, n
),
evidence AS (
    SELECT incidents.*, event_time, service, src_bytes, dst_bytes,
           count(service) OVER (PARTITION BY incidents.device_id, started_at, service) AS uses
    FROM incidents
    LEFT JOIN (SELECT *, $event_time AS event_time FROM records WHERE copy_no = 1) logs
      ON logs.device_id = incidents.device_id
     AND event_time BETWEEN started_at - INTERVAL 10 MINUTES AND ended_at + INTERVAL 10 MINUTES
)
SELECT device_id, started_at, ended_at,
       count(*) FILTER (event_time < started_at) AS logs_before,
       count(*) FILTER (event_time BETWEEN started_at AND ended_at) AS logs_during,
       count(*) FILTER (event_time > ended_at) AS logs_after,
       count(DISTINCT service) AS services, first(service ORDER BY uses DESC, service) AS top_service,
       sum(greatest(src_bytes, 0))::BIGINT AS src_bytes, sum(greatest(dst_bytes, 0))::BIGINT AS dst_bytes
FROM evidence
GROUP BY device_id, started_at, ended_at
