-- uses: checked_lines
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND len(cells) < 43) AS short_lines,
       count(*) FILTER (len(cells) > 43) AS long_lines,
       count(bad_field) AS bad_number_lines,
       min(position) FILTER (faulty) AS first_faulty_line,
       first(bad_field ORDER BY position) FILTER (faulty) AS first_bad_field,
       NOT bool_or(faulty) AS accepted
FROM checked_lines
GROUP BY file_name
