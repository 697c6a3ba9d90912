-- Students restored to 2025-07-01 minus 30 days, i.e. 2025-06-01 00:00:00.
WITH entries AS (
    SELECT CASE WHEN action_type = 'INSERT' THEN new_id ELSE old_id END AS id, action_time, log_id, action_type,
           old_name, old_group_id
    FROM student_log
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) AS rn FROM entries WHERE id IS NOT NULL AND action_time >= TIMESTAMP '2025-06-01 00:00:00') WHERE rn = 1
)
SELECT id, name, group_id FROM students WHERE id NOT IN (SELECT id FROM firsts)
UNION ALL
SELECT id, old_name, old_group_id FROM firsts WHERE action_type IN ('UPDATE', 'DELETE')
