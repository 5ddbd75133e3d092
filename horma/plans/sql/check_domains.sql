SELECT DISTINCT file_name, line_no, tuple_no, if(right_count, column_name, '*') AS column_name,
       table_name, rule, if(right_count, value, NULL) AS value
FROM {{dump_values}}
WHERE rule IS NOT NULL
