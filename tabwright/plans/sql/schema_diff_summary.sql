-- Counts of missing, changed, obsolete and cyclic objects.
WITH RECURSIVE edges AS (
    SELECT DISTINCT c.table_name, p.table_name AS depends_on
    FROM catalog_constraints c JOIN catalog_constraints p ON p.owner = 'APP_DEV' AND p.constraint_name = c.r_constraint_name
    WHERE c.owner = 'APP_DEV' AND c.constraint_type = 'R'
),
nodes AS (SELECT table_name FROM edges UNION SELECT depends_on FROM edges),
paths(table_name, ancestor, distance) AS (
    SELECT table_name, depends_on, 1 FROM edges
    UNION
    SELECT p.table_name, e.depends_on, p.distance + 1 FROM paths p JOIN edges e ON e.table_name = p.ancestor
    WHERE p.distance < (SELECT count(*) FROM nodes)
),
closure AS (SELECT table_name, ancestor, min(distance) AS distance FROM paths GROUP BY table_name, ancestor),
cyc AS (
    SELECT a.table_name, min(b.ancestor) AS cycle_group, count(*) AS members
    FROM closure a JOIN closure b ON b.table_name = a.table_name
    JOIN closure r ON r.table_name = b.ancestor AND r.ancestor = a.table_name
    WHERE EXISTS (SELECT 1 FROM closure s WHERE s.table_name = a.table_name AND s.ancestor = a.table_name)
      AND a.ancestor = a.table_name
    GROUP BY a.table_name
),
changed AS (
    SELECT d.table_name, d.n AS dev_columns, p.n AS prod_columns, d.s AS dev_structure, p.s AS prod_structure
    FROM (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_DEV') GROUP BY table_name) d JOIN (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_PROD') GROUP BY table_name) p ON p.table_name = d.table_name
    WHERE d.n <> p.n OR d.s <> p.s
),
m AS (SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE') EXCEPT SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE')),
o AS (SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE') EXCEPT SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE'))
SELECT 'missing_tables' AS category, (SELECT count(*) FROM m WHERE object_type = 'TABLE') AS objects
UNION ALL SELECT 'missing_procedures', (SELECT count(*) FROM m WHERE object_type = 'PROCEDURE')
UNION ALL SELECT 'changed_tables', (SELECT count(*) FROM changed)
UNION ALL SELECT 'obsolete_tables', (SELECT count(*) FROM o WHERE object_type = 'TABLE')
UNION ALL SELECT 'obsolete_procedures', (SELECT count(*) FROM o WHERE object_type = 'PROCEDURE')
UNION ALL SELECT 'cyclic_tables', (SELECT count(*) FROM cyc)
