-- uses: live_records
SELECT feature, count(number) AS value_count, count(number) FILTER (streamed) AS stream_count,
       avg(number) AS mean, stddev_pop(number) AS std
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS number
    FROM (
        SELECT false AS streamed, $each_numeric FROM connections
        UNION ALL
        SELECT true, $each_numeric FROM records
        UNION ALL
        SELECT NULL, unnest($numeric_list), NULL
    )
)
GROUP BY feature
