numbers AS (SELECT row_id, $each_number FROM records),
complete AS (SELECT row_id FROM numbers GROUP BY row_id HAVING count_if(isfinite(value)) = count(*)),
inputs AS (
    SELECT row_id, feature, feature AS term,
           (value - coalesce(mean, 0)) / coalesce(nullif(std, 0), 1) AS input
    FROM numbers JOIN complete USING (row_id) LEFT JOIN scaler_params USING (feature)
    UNION ALL
    SELECT row_id, unnest(['bias', 'protocol_type', 'service', 'flag']),
           unnest(['bias', 'protocol_type=' || protocol_type, 'service=' || service, 'flag=' || flag]),
           1
    FROM records JOIN complete USING (row_id)
),
linear_margins AS (
    SELECT row_id, sum(input * weight) AS linear_margin
    FROM inputs JOIN linear_weights USING (term)
    GROUP BY row_id
),
unit_weights AS (
    SELECT term, generate_subscripts(weights, 1) AS unit, unnest(weights) AS weight
    FROM network_weights
),
hidden_units AS (
    SELECT row_id, unit, greatest(sum(input * weight), 0) AS activation
    FROM inputs JOIN unit_weights USING (term)
    GROUP BY row_id, unit
),
network_margins AS (
    SELECT row_id,
           sum(activation * weight) + (SELECT weight FROM unit_weights WHERE term = 'output_bias')
               AS network_margin
    FROM hidden_units JOIN unit_weights USING (unit)
    WHERE term = 'output'
    GROUP BY row_id
),
scored AS (
    SELECT *, label AS original_label,
           CASE WHEN network_margin > 0 THEN 'ATTACK' ELSE 'NORMAL' END AS status
    FROM records LEFT JOIN linear_margins USING (row_id) LEFT JOIN network_margins USING (row_id)
),
labelled_margins AS (
    SELECT protocol_type, label <> 'normal' AS is_attack, unnest(['linear', 'network']) AS model,
           unnest([linear_margin, network_margin]) AS margin
    FROM scored
    WHERE label IS NOT NULL AND network_margin IS NOT NULL
)
