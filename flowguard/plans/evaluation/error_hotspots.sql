-- uses: archived_records, margins
SELECT *, (false_alarms + missed) / logs AS error_rate,
       (false_alarms + missed) / sum(false_alarms + missed) OVER () AS error_share
FROM (
    SELECT protocol_type, service, flag, count(*) AS logs,
           count(*) FILTER (status = 'ATTACK' AND label = 'normal') AS false_alarms,
           count(*) FILTER (status = 'NORMAL' AND label <> 'normal') AS missed
    FROM scored
    WHERE label IS NOT NULL
    GROUP BY protocol_type, service, flag
)
WHERE false_alarms + missed > 0
