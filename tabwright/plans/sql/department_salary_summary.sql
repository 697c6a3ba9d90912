-- Total and average salary per department over salaries above 1000.
SELECT d.dept_id, d.dept_name, CAST(sum(e.salary) AS DECIMAL(28,2)) AS total_salary, avg(e.salary)::DOUBLE AS avg_salary
FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE e.salary > 1000
GROUP BY d.dept_id, d.dept_name
