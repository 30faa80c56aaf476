-- uses: archived_records
SELECT device_id, count(*) AS logs, count(*) - count(lag) AS untimed,
       count(*) FILTER (lag < 0) AS ahead, count(*) FILTER (lag > 3_600_000_000) AS late,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_micros,
       min(lag) AS min_lag_micros, max(lag) AS max_lag_micros
FROM (SELECT *, epoch_us(arrived_at) - epoch_us($event_time) AS lag FROM records)
WHERE copy_no = 1 AND device_id IS NOT NULL
GROUP BY device_id
