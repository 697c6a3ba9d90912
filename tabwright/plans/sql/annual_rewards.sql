-- Yearly pay with a ten percent bonus; null for null or negative salary.
SELECT emp_id, emp_name, salary,
       CASE WHEN salary >= 0 THEN CAST(salary * 13.2 AS DECIMAL(38,6)) END AS reward
FROM employees
