records AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, row_number() OVER (PARTITION BY log_id) AS copy_no,
           log_id, $arrived_at AS arrived_at, timestamp, device_id, features.*
    FROM device_logs
)
