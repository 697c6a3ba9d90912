-- CREATE OR REPLACE statements for procedures only in APP_DEV.
WITH procs AS (
    SELECT m.object_name,
           'CREATE OR REPLACE ' || b.body || CASE WHEN ends_with(b.body, ';') THEN '' ELSE ';' END AS statement
    FROM (SELECT object_name FROM (SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE') EXCEPT SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE')) WHERE object_type = 'PROCEDURE') m
    LEFT JOIN (
        SELECT object_name, regexp_replace(coalesce(array_to_string(list_filter(source_lines, lambda x: x IS NOT NULL), ''), ''), '[ \t\r\n]+$', '') AS body
        FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type = 'PROCEDURE'
    ) b ON b.object_name = m.object_name
)
SELECT object_name, statement FROM procs
