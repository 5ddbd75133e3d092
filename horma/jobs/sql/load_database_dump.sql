SELECT table_name, count(fate) AS tuples, count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'loaded') AS loaded,
       sum(if(fate = 'loaded', null_values, 0))::BIGINT AS null_values,
       sum(if(fate = 'loaded', text_chars, 0))::BIGINT AS text_chars
FROM (SELECT DISTINCT table_name FROM {{dump_columns}})
LEFT JOIN {{dump_rows}} USING (table_name)
GROUP BY 1
