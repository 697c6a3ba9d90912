-- Group counters plus the deltas logged in [2025-01-01, 2025-07-01).
WITH win AS (SELECT * FROM student_log WHERE action_time >= TIMESTAMP '2025-01-01 00:00:00' AND action_time < TIMESTAMP '2025-07-01 00:00:00'),
deltas AS (
    SELECT new_group_id AS group_id, 1 AS delta FROM win WHERE action_type = 'INSERT' OR (action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id)
    UNION ALL
    SELECT old_group_id, -1 FROM win WHERE action_type = 'DELETE' OR (action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id)
),
sums AS (SELECT group_id, sum(delta) AS d FROM deltas WHERE group_id IS NOT NULL GROUP BY group_id)
SELECT g.id, g.name, CAST(g.c_val + coalesce(s.d, 0) AS BIGINT) AS c_val FROM study_groups g LEFT JOIN sums s ON s.group_id = g.id
