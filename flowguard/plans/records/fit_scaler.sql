SELECT feature, count(number) AS value_count, avg(number) AS mean, stddev_pop(number) AS std,
       coalesce(nullif(std, 0), 1) AS divisor
FROM (
    SELECT feature, CASE WHEN isfinite(value) THEN value END AS number
    FROM (SELECT $each_numeric FROM connections UNION ALL SELECT unnest($numeric_list), NULL)
)
GROUP BY feature
