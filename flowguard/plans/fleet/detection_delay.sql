-- uses: detections
SELECT hour_start, detections, detections - n AS untimed,
       delays[(n * 50 + 99) // 100] AS p50_micros, delays[(n * 95 + 99) // 100] AS p95_micros,
       delays[(n * 99 + 99) // 100] AS p99_micros, delays[n] AS max_micros
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS detections, count(event_time) AS n,
           list_sort(list(epoch_us(arrived_at) - epoch_us(event_time)), 'ASC', 'NULLS LAST') AS delays
    FROM detections
    GROUP BY hour_start
)
