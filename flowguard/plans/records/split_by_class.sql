SELECT record_id, label, CASE WHEN label = 'normal' THEN 'normal' ELSE 'attack' END AS record_class
FROM connections
