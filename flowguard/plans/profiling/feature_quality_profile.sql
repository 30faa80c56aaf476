-- uses: archived_records
SELECT feature AS field, count(log_id) - count(value) AS null_count,
       count(value) - count(usable) AS not_finite,
       count(*) FILTER (usable < 0 OR usable > 1 AND at_most_one) AS out_of_range,
       count(DISTINCT usable) AS distinct_values, min(usable) AS min_value, max(usable) AS max_value
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS usable,
           ends_with(feature, '_rate')
               OR feature IN ('land', 'logged_in', 'is_host_login', 'is_guest_login') AS at_most_one
    FROM (SELECT log_id, $each_number FROM records UNION ALL SELECT NULL, unnest($number_list), NULL)
)
GROUP BY feature
UNION ALL
SELECT feature, count(log_id) - count(value), 0, 0, count(DISTINCT value), NULL, NULL
FROM (SELECT log_id, $each_text FROM records UNION ALL SELECT NULL, unnest($text_list), NULL)
GROUP BY feature
