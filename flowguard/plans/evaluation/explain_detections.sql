-- uses: archived_records, margins
SELECT log_id,
       row_number() OVER (PARTITION BY log_id ORDER BY contribution DESC, feature)::INTEGER AS place,
       device_id, feature, contribution, linear_margin AS margin
FROM scored JOIN (
    SELECT row_id, feature, coalesce(input * weight, 0) AS contribution
    FROM inputs LEFT JOIN linear_weights USING (term)
    WHERE feature <> 'bias'
) USING (row_id)
WHERE copy_no = 1 AND linear_margin > 0
QUALIFY place <= 3
