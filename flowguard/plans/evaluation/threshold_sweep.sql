-- uses: archived_records, margins
SELECT threshold_no, threshold,
       count(*) FILTER (is_attack AND margin > threshold) AS caught,
       count(*) FILTER (is_attack AND margin <= threshold) AS missed,
       count(*) FILTER (NOT is_attack AND margin > threshold) AS false_alarms,
       count(*) FILTER (NOT is_attack AND margin <= threshold) AS passed,
       caught / nullif(caught + missed, 0) AS attack_recall,
       false_alarms / nullif(false_alarms + passed, 0) AS false_alarm_rate,
       caught / nullif(caught + false_alarms, 0) AS attack_precision
FROM (SELECT range::INTEGER AS threshold_no, -6 + range / 4 AS threshold FROM range(49))
LEFT JOIN labelled_margins ON model = 'network'
GROUP BY threshold_no, threshold
