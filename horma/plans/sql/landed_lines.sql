SELECT file_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT file_name, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landing_files
)
