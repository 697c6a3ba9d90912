-- Lines of production procedures that use a table to be changed or dropped.
WITH changed AS (
    SELECT d.table_name, d.n AS dev_columns, p.n AS prod_columns, d.s AS dev_structure, p.s AS prod_structure
    FROM (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_DEV') GROUP BY table_name) d JOIN (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_PROD') GROUP BY table_name) p ON p.table_name = d.table_name
    WHERE d.n <> p.n OR d.s <> p.s
),
dropped AS (
    SELECT DISTINCT object_name FROM catalog_objects p WHERE owner = 'APP_PROD' AND object_type = 'TABLE'
        AND NOT EXISTS (SELECT 1 FROM catalog_objects d WHERE d.owner = 'APP_DEV' AND d.object_type = 'TABLE' AND d.object_name = p.object_name)
),
tables AS (
    SELECT object_name AS table_name, 'DROPPED' AS change FROM dropped
    UNION ALL
    SELECT table_name, 'CHANGED' FROM changed WHERE table_name NOT IN (SELECT object_name FROM dropped)
),
lines AS (
    SELECT object_name, unnest(source_lines) AS line
    FROM (SELECT DISTINCT object_name, source_lines FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type = 'PROCEDURE')
    WHERE object_name IN (SELECT object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type = 'PROCEDURE')
)
SELECT object_name AS procedure_name, table_name, change, count(*) AS lines
FROM lines JOIN tables ON list_contains(regexp_extract_all(upper(line), '[\p{L}\p{Nd}_$#]+'), upper(table_name))
GROUP BY ALL
