-- Students that BATCH_SYNC changed since 2025-06-01, and what undoing it makes of them.
WITH entries AS (
    SELECT CASE WHEN action_type = 'INSERT' THEN new_id ELSE old_id END AS id, *, coalesce(upper(trim(user_name)) = 'BATCH_SYNC', false) AS theirs
    FROM student_log WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) AS rn FROM entries WHERE id IS NOT NULL AND theirs AND action_time >= TIMESTAMP '2025-06-01') WHERE rn = 1
),
judged AS (
    SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM entries e WHERE e.id = f.id AND NOT e.theirs AND (e.action_time > f.action_time OR e.action_time = f.action_time AND e.log_id > f.log_id)) THEN 'CONFLICT'
                     WHEN f.action_type = 'INSERT' THEN 'REMOVED' ELSE 'RESTORED' END AS outcome
    FROM firsts f
)
SELECT j.id, outcome, CASE outcome WHEN 'CONFLICT' THEN s.name WHEN 'RESTORED' THEN old_name END AS name, CASE outcome WHEN 'CONFLICT' THEN s.group_id WHEN 'RESTORED' THEN old_group_id END AS group_id
FROM judged j LEFT JOIN students s ON s.id = j.id
