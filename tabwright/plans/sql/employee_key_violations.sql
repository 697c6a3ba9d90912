-- Null and repeated employee keys.
SELECT emp_id, count(*) AS copies FROM employees GROUP BY emp_id HAVING emp_id IS NULL OR count(*) > 1
