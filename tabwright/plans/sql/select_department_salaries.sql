-- Employees joined to their department, salary above 1000.
SELECT e.emp_id, e.emp_name, d.dept_name, e.salary FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE e.salary > 1000
