WITH loaded AS MATERIALIZED (
    SELECT * FROM {{dump_rows}}
    WHERE fate = 'loaded' AND table_name NOT IN ('estados', 'municipios')
), ids AS MATERIALIZED (
    SELECT table_name, row_key, try_cast(row_key AS BIGINT) AS old_id
    FROM loaded WHERE row_key NOT LIKE '%,%'
), pointers AS MATERIALIZED (
    SELECT table_name AS child, row_key AS child_key, place, parent, on_delete,
           try_cast(compared_fields[place] AS BIGINT) AS target
    FROM loaded JOIN {{dump_columns}} USING (table_name)
    WHERE parent NOT IN ('estados', 'municipios')
), requests AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY old_id) AS new_id
    FROM ids QUALIFY new_id <> old_id
), judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN old_id IN (SELECT target FROM pointers WHERE parent = r.table_name AND on_delete = 'N')
            THEN 'blocked'
        WHEN new_id IN (SELECT target FROM pointers WHERE parent = r.table_name)
          OR new_id IN (SELECT old_id FROM ids WHERE table_name = r.table_name)
            THEN 'taken'
        ELSE 'changed'
    END AS outcome
    FROM requests AS r
), parents AS (
    SELECT child AS table_name, child_key AS row_key,
           list(coalesce(new_id, target) ORDER BY place) AS targets
    FROM pointers
    LEFT JOIN judged ON (table_name, old_id, outcome) = (parent, target, 'changed')
    GROUP BY 1, 2
)
SELECT table_name, old_id, new_id, outcome, if(outcome = 'changed', new_id, old_id) AS final_id,
       coalesce(targets, []) AS parent_ids,
       (SELECT count(*) FROM pointers WHERE parent = table_name AND target = old_id)
           AS referring_rows
FROM judged LEFT JOIN parents USING (table_name, row_key)
