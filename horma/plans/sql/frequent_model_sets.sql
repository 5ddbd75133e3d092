WITH RECURSIVE members AS {{basket_members}}, occurrences AS (
    SELECT sale_id, [model_id] AS models FROM members
    UNION ALL
    SELECT sale_id, list_append(models, model_id)
    FROM occurrences JOIN members USING (sale_id)
    WHERE model_id > models[-1]
    QUALIFY count(*) OVER (PARTITION BY models, model_id) >= 20
), found AS (
    SELECT models, count(*) AS baskets FROM occurrences WHERE len(models) > 1 GROUP BY 1
)
SELECT array_to_string(models, ',') AS model_ids, len(models)::INT AS set_size, baskets,
       NOT EXISTS (
           FROM found AS larger
           WHERE len(larger.models) > len(found.models)
               AND list_has_all(larger.models, found.models)
       ) AS maximal
FROM found
