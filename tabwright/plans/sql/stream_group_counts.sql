-- Net student change per group id over the whole log.
WITH win AS (SELECT * FROM student_log),
deltas AS (
    SELECT new_group_id AS group_id, 1 AS delta FROM win WHERE action_type = 'INSERT' OR (action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id)
    UNION ALL
    SELECT old_group_id, -1 FROM win WHERE action_type = 'DELETE' OR (action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id)
)
SELECT group_id, CAST(sum(delta) AS BIGINT) AS delta FROM deltas WHERE group_id IS NOT NULL GROUP BY group_id
