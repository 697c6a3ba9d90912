-- APP_DEV tables on a foreign-key cycle with their component.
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
)
SELECT table_name, cycle_group, members FROM cyc
