-- The same select restricted to ids that also have a salary below 1800.
SELECT e.emp_id, e.emp_name, d.dept_name, e.salary FROM employees e JOIN departments d ON e.dept_id = d.dept_id
WHERE e.salary > 1000 AND e.emp_id IN (SELECT emp_id FROM employees WHERE salary < 1800 AND emp_id IS NOT NULL)
