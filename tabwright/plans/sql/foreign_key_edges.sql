-- Child-to-parent table pairs from APP_DEV foreign keys.
WITH edges AS (
    SELECT DISTINCT c.table_name, p.table_name AS depends_on
    FROM catalog_constraints c JOIN catalog_constraints p ON p.owner = 'APP_DEV' AND p.constraint_name = c.r_constraint_name
    WHERE c.owner = 'APP_DEV' AND c.constraint_type = 'R'
)
SELECT * FROM edges
