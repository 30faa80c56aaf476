-- uses: detections
SELECT arrived_at::DATE AS arrival_day, count(*) AS detections,
       count(*) FILTER (is_attack IS NULL) AS unlabelled,
       count(*) FILTER (is_attack AND status = 'ATTACK') AS caught,
       count(*) FILTER (is_attack AND status <> 'ATTACK') AS missed,
       count(*) FILTER (NOT is_attack AND status = 'ATTACK') AS false_alarms,
       count(*) FILTER (NOT is_attack AND status <> 'ATTACK') AS passed,
       (caught + passed) / nullif(caught + missed + false_alarms + passed, 0) AS accuracy,
       caught / nullif(caught + false_alarms, 0) AS attack_precision,
       caught / nullif(caught + missed, 0) AS attack_recall,
       false_alarms / nullif(false_alarms + passed, 0) AS false_alarm_rate
FROM (SELECT *, nullif(original_label, 'N/A') <> 'normal' AS is_attack FROM detections)
GROUP BY arrival_day
