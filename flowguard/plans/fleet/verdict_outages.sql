-- uses: detections, archived_records
WITH live_minutes AS (SELECT DISTINCT date_trunc('minute', arrived_at) AS minute FROM detections),
unserved AS (
    SELECT arrived_at, (SELECT max(minute) FROM live_minutes WHERE minute <= arrived_at) AS last_live
    FROM records
    WHERE copy_no = 1 AND date_trunc('minute', arrived_at) NOT IN (SELECT minute FROM live_minutes)
)
SELECT min(arrived_at) AS first_log_at, max(arrived_at) AS last_log_at, count(*) AS logs
FROM unserved
GROUP BY last_live
HAVING last_log_at - first_log_at >= INTERVAL 30 MINUTES
