-- Delete-log rows of students in groups named HIS-*.
SELECT 'DELETE' AS action_type, s.id AS old_id, s.name AS old_name, s.group_id AS old_group_id
FROM students s WHERE s.group_id IN (SELECT id FROM study_groups WHERE starts_with(upper(trim(name)), 'HIS-'))
