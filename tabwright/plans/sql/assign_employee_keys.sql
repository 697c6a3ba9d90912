-- Pending employees get keys above the largest key, oldest hire first.
WITH m AS (SELECT coalesce(max(emp_id), 0) AS top FROM employees)
SELECT emp_id, emp_name, salary, dept_id, hired_at FROM employees WHERE emp_id IS NOT NULL
UNION ALL
SELECT (SELECT top FROM m) + row_number() OVER (ORDER BY hired_at NULLS FIRST, emp_name NULLS FIRST, salary NULLS FIRST, dept_id NULLS FIRST),
       emp_name, salary, dept_id, hired_at
FROM employees WHERE emp_id IS NULL
