-- Moves between pairs of groups.
SELECT old_group_id AS from_group_id, new_group_id AS to_group_id, count(*) AS moves
FROM student_log WHERE action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id
GROUP BY ALL
