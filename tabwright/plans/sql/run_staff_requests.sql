-- An insert, an update and a delete, each on what the one before left.
WITH inserted AS (
    SELECT emp_id, salary, dept_id FROM employees
    UNION ALL SELECT (SELECT coalesce(max(emp_id), 0) + 1 FROM employees), 1300.00, 10
),
flagged AS (SELECT *, coalesce(dept_id = 10 AND emp_id IN (SELECT emp_id FROM inserted WHERE salary < 1500 AND emp_id IS NOT NULL), false) AS hit FROM inserted),
updated AS (SELECT emp_id, CASE WHEN hit THEN CAST(round(salary * 1.05, 2) AS DECIMAL(18,2)) ELSE salary END AS salary, dept_id FROM flagged),
judged AS (SELECT *, coalesce(salary < 1000 AND emp_id IN (SELECT emp_id FROM updated WHERE dept_id = 20 AND emp_id IS NOT NULL), false) AS hit FROM updated)
SELECT 1 AS step, 'INSERT' AS request, 1 AS rows_affected, count(*) AS employees, CAST(sum(salary) AS DECIMAL(28,2)) AS total_salary FROM inserted
UNION ALL SELECT 2, 'UPDATE', (SELECT count(*) FROM flagged WHERE hit), count(*), CAST(sum(salary) AS DECIMAL(28,2)) FROM updated
UNION ALL SELECT 3, 'DELETE', (SELECT count(*) FROM judged WHERE hit), count(*), CAST(sum(salary) AS DECIMAL(28,2)) FROM judged WHERE NOT hit
