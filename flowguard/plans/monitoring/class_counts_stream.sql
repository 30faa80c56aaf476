-- uses: live_records
SELECT CASE WHEN label = 'normal' THEN 'normal' ELSE 'attack' END AS record_class,
       count(*) AS messages, count(*) - count(label) AS unlabelled, max(log_offset) AS last_offset
FROM records
GROUP BY record_class
