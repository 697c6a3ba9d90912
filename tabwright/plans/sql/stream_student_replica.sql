-- Each student's last logged change, unless it deleted them.
SELECT id, new_name AS name, new_group_id AS group_id, action_time AS changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY action_time DESC, log_id DESC) AS rn FROM (
        SELECT *, CASE WHEN action_type = 'INSERT' THEN new_id ELSE old_id END AS id FROM student_log WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')
    ) WHERE id IS NOT NULL
) WHERE rn = 1 AND action_type <> 'DELETE'
