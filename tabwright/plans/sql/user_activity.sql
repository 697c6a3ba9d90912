-- Student changes per user, day and action.
SELECT upper(trim(user_name)) AS "user", CAST(action_time AS DATE) AS action_date, action_type, count(*) AS changes
FROM student_log GROUP BY ALL
