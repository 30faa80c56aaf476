WITH profiles AS (
    SELECT label, feature, count(number) AS value_count, avg(number) AS mean,
           stddev_pop(number) AS std, median(number) AS median_value
    FROM (
        SELECT *, CASE WHEN isfinite(value) THEN value END AS number
        FROM (SELECT label, $each_numeric FROM connections)
    )
    GROUP BY label, feature
)
SELECT own.*, (own.mean - normal.mean) / if(normal.std = 0, 1, normal.std) AS shift_from_normal
FROM profiles own LEFT JOIN profiles normal ON normal.feature = own.feature AND normal.label = 'normal'
