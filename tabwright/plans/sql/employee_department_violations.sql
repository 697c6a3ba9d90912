-- Employees pointing at a missing department.
SELECT emp_id, emp_name, dept_id FROM employees e
WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
