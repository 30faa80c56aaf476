WITH complete AS (
    SELECT record_id
    FROM (SELECT record_id, $each_number FROM connections)
    GROUP BY record_id
    HAVING count_if(isfinite(value)) = count(*)
),
numbers AS (
    SELECT record_id, $each_numeric FROM connections SEMI JOIN complete USING (record_id)
    UNION ALL
    SELECT NULL, unnest($numeric_list), NULL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.record_id) AS records,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
       END AS correlation
FROM numbers a JOIN numbers b ON a.record_id IS NOT DISTINCT FROM b.record_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
