-- CREATE TABLE statements for production of every table in the dependency order.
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
chg AS (
    SELECT object_name AS table_name FROM (SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE') EXCEPT SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE')) WHERE object_type = 'TABLE'
    UNION SELECT table_name FROM changed
),
ord_nodes AS (SELECT table_name FROM chg UNION SELECT ancestor FROM closure WHERE table_name IN (SELECT table_name FROM chg)),
blocked AS (SELECT table_name FROM cyc UNION SELECT table_name FROM closure WHERE ancestor IN (SELECT table_name FROM cyc)),
free_edges AS (SELECT * FROM edges WHERE table_name NOT IN (SELECT table_name FROM blocked)),
lp(table_name, depth) AS (
    SELECT table_name, 0 FROM ord_nodes WHERE table_name NOT IN (SELECT table_name FROM blocked)
    UNION
    SELECT e.table_name, lp.depth + 1 FROM lp JOIN free_edges e ON e.depends_on = lp.table_name
    WHERE lp.depth < (SELECT count(*) FROM nodes)
),
dep_order AS (
    SELECT n.table_name,
           CASE WHEN n.table_name IN (SELECT table_name FROM blocked) THEN NULL ELSE (SELECT max(depth) FROM lp WHERE lp.table_name = n.table_name) END AS level,
           n.table_name IN (SELECT table_name FROM chg) AS changed,
           n.table_name IN (SELECT table_name FROM cyc) AS on_cycle
    FROM ord_nodes n
),
col_lines AS (
    SELECT table_name, 0 AS kind, column_id AS pos, '' AS cname,
           '    "' || column_name || '" ' || data_type
           || CASE WHEN data_type IN ('VARCHAR2', 'CHAR') AND data_length IS NOT NULL THEN '(' || data_length || ')'
                   WHEN data_type = 'NUMBER' AND data_precision IS NOT NULL THEN '(' || data_precision || ',' || coalesce(data_scale, 0) || ')'
                   ELSE '' END
           || CASE WHEN nullable = 'N' THEN ' NOT NULL' ELSE '' END AS line
    FROM (SELECT DISTINCT ON (table_name, column_name) * FROM catalog_columns WHERE owner = 'APP_DEV')
),
con_lines AS (
    SELECT k.table_name, CASE WHEN k.constraint_type = 'P' THEN 1 ELSE 2 END, 0, k.constraint_name,
           '    CONSTRAINT "' || k.constraint_name || '" '
           || CASE WHEN k.constraint_type = 'P' THEN 'PRIMARY KEY ("' || array_to_string(k.column_names, '","') || '")'
                   ELSE 'FOREIGN KEY ("' || array_to_string(k.column_names, '","') || '") REFERENCES "APP_PROD"."' || r.table_name || '" ("' || array_to_string(r.column_names, '","') || '")' END
    FROM (SELECT DISTINCT ON (constraint_name) * FROM catalog_constraints WHERE owner = 'APP_DEV' AND constraint_type IN ('P', 'R')) k
    LEFT JOIN (SELECT DISTINCT ON (owner, constraint_name) * FROM catalog_constraints) r
      ON r.owner = coalesce(k.r_owner, k.owner) AND r.constraint_name = k.r_constraint_name
),
ddl AS (
    SELECT o.table_name, 'CREATE TABLE "APP_PROD"."' || o.table_name || '" (' || chr(10)
           || coalesce((SELECT string_agg(line, ',' || chr(10) ORDER BY kind, pos, cname) FROM (SELECT * FROM col_lines UNION ALL SELECT * FROM con_lines) l WHERE l.table_name = o.table_name), '')
           || chr(10) || ');' AS statement
    FROM dep_order o
)
SELECT table_name, statement FROM ddl
