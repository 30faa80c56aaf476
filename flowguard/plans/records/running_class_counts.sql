-- uses: archived_records
SELECT log_id, CASE WHEN label = 'normal' THEN 'normal' ELSE 'attack' END AS record_class,
       count(*) FILTER (label = 'normal') OVER (ORDER BY log_id) AS normal_count,
       count(*) FILTER (label IS DISTINCT FROM 'normal') OVER (ORDER BY log_id) AS attack_count
FROM records
WHERE copy_no = 1
