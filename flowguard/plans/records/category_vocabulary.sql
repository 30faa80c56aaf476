SELECT feature,
       row_number() OVER (PARTITION BY feature ORDER BY min(record_id))::INTEGER AS category_no,
       value AS category, count(*) AS records
FROM (SELECT record_id, $each_text FROM connections)
WHERE feature <> 'label'
GROUP BY feature, value
