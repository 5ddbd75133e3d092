SELECT * EXCLUDE (listed) FROM {{landed_tuples}} WHERE file_name LIKE 'dump/%'
