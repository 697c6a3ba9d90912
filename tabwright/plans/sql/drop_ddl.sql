-- DROP statements for production objects gone from APP_DEV.
WITH drops AS (
    SELECT object_type, object_name, 'DROP ' || object_type || ' "APP_PROD"."' || object_name || '";' AS statement
    FROM (SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE') EXCEPT SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE'))
)
SELECT * FROM drops
