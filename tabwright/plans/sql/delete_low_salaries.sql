-- Rows deleted by the low-salary request.
SELECT emp_id, emp_name, salary, dept_id, hired_at FROM employees
WHERE salary < 1000 AND emp_id IN (SELECT emp_id FROM employees WHERE dept_id = 20 AND emp_id IS NOT NULL)
