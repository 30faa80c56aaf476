split_lines AS (
    SELECT line_id, file_name, regexp_full_match(line, ' *') AS blank,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS position,
           [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN cell END
            FOR cell IN string_split(line, ',')] AS cells
    FROM connection_lines
),
bad_cells AS (
    SELECT line_id, arg_min(field, cell_no) AS bad_field
    FROM (
        SELECT line_id, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell,
               unnest($field_list) AS field
        FROM split_lines
        WHERE NOT blank AND len(cells) <= 43
    )
    WHERE field NOT IN ('protocol_type', 'service', 'flag', 'label')
      AND (NOT regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           OR NOT ends_with(field, '_rate')
              AND (TRY_CAST(cell AS DOUBLE) % 1 <> 0
                   OR TRY_CAST(cell AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647))
    GROUP BY line_id
),
checked_lines AS (
    SELECT *, len(cells) > 43 OR bad_field IS NOT NULL AS faulty
    FROM split_lines LEFT JOIN bad_cells USING (line_id)
)
