-- uses: live_records
SELECT feature, value AS category, count(*) AS messages, count(DISTINCT device_id) AS devices,
       min(log_offset) AS first_offset, count(*) / (SELECT count(*) FROM records) AS message_share
FROM (SELECT log_offset, device_id, $each_text FROM records)
WHERE feature <> 'label' AND feature || '=' || value NOT IN (SELECT term FROM network_weights)
GROUP BY feature, value
