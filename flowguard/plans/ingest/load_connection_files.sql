-- uses: checked_lines
SELECT file_name, $typed_cells
FROM checked_lines
WHERE NOT blank AND file_name NOT IN (SELECT file_name FROM checked_lines WHERE faulty)
