-- Change rows from students at 2025-04-01 00:00:00 to the current table.
WITH before AS (
    WITH entries AS (
    SELECT CASE WHEN action_type = 'INSERT' THEN new_id ELSE old_id END AS id, action_time, log_id, action_type,
           old_name, old_group_id
    FROM student_log
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) AS rn FROM entries WHERE id IS NOT NULL AND action_time > TIMESTAMP '2025-04-01 00:00:00') WHERE rn = 1
)
SELECT id, name, group_id FROM students WHERE id NOT IN (SELECT id FROM firsts)
UNION ALL
SELECT id, old_name, old_group_id FROM firsts WHERE action_type IN ('UPDATE', 'DELETE')

)
SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN b.id IS NULL THEN 'I' WHEN a.id IS NULL THEN 'D' ELSE 'U' END AS op,
       b.name AS old_name, b.group_id AS old_group_id, a.name AS new_name, a.group_id AS new_group_id
FROM before b FULL OUTER JOIN students a ON a.id = b.id
WHERE b.id IS NULL OR a.id IS NULL OR b.name IS DISTINCT FROM a.name OR b.group_id IS DISTINCT FROM a.group_id
