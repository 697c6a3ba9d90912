-- Hit rows of the five percent raise in department 10.
SELECT emp_id, salary AS old_salary, CAST(round(salary * 1.05, 2) AS DECIMAL(18,2)) AS new_salary
FROM employees
WHERE dept_id = 10 AND salary IS NOT NULL AND emp_id IN (SELECT emp_id FROM employees WHERE salary < 1500 AND emp_id IS NOT NULL)
