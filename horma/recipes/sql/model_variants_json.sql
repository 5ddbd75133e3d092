SELECT model_id,
       to_json(list_sort(list({'size_id': size_id, 'color_id': color_id, 'skus': n})))::VARCHAR
           AS variants
FROM (SELECT model_id, size_id, color_id, count(*) AS n FROM skus GROUP BY ALL)
GROUP BY 1
