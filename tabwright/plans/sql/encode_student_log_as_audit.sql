-- The student log in the shared text audit form.
SELECT log_id AS audit_id, 'STUDENTS' AS table_name,
       CAST(CASE WHEN action_type = 'INSERT' THEN new_id ELSE old_id END AS VARCHAR) AS pk_value,
       'name=' || coalesce(CASE WHEN action_type = 'INSERT' THEN new_name ELSE old_name END, '')
       || ', group_id=' || coalesce(CAST(CASE WHEN action_type = 'INSERT' THEN new_group_id ELSE old_group_id END AS VARCHAR), '') AS changed_data,
       CASE action_type WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' WHEN 'DELETE' THEN 'D' END AS operation_type,
       action_time AS change_time
FROM student_log
