-- Direct and indirect parents of every APP_DEV table with the shortest distance.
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
closure AS (SELECT table_name, ancestor, min(distance) AS distance FROM paths GROUP BY table_name, ancestor)
SELECT table_name, ancestor, CAST(distance AS INTEGER) AS distance FROM closure
