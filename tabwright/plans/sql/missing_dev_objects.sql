-- Objects in APP_DEV and not in APP_PROD.
SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_DEV' AND object_type IN ('TABLE', 'PROCEDURE')
EXCEPT
SELECT DISTINCT object_type, object_name FROM catalog_objects WHERE owner = 'APP_PROD' AND object_type IN ('TABLE', 'PROCEDURE')
