-- One ALTER TABLE per column that differs between the development and production form of a table.
WITH typed AS (
    SELECT DISTINCT owner, table_name, column_name, nullable,
        data_type || CASE
            WHEN data_type IN ('VARCHAR2', 'CHAR') AND data_length IS NOT NULL THEN '(' || data_length || ')'
            WHEN data_type = 'NUMBER' AND data_precision IS NOT NULL THEN '(' || data_precision || ',' || coalesce(data_scale, 0) || ')'
            ELSE '' END AS type
    FROM catalog_columns
),
dev AS (SELECT * FROM typed WHERE owner = 'APP_DEV' AND table_name IN (SELECT table_name FROM typed WHERE owner = 'APP_PROD')),
prod AS (SELECT * FROM typed WHERE owner = 'APP_PROD' AND table_name IN (SELECT table_name FROM typed WHERE owner = 'APP_DEV'))
SELECT table_name, column_name, 'ADD' AS action,
    'ALTER TABLE "APP_PROD"."' || table_name || '" ADD ("' || column_name || '" ' || type || CASE WHEN nullable = 'N' THEN ' NOT NULL' ELSE '' END || ');' AS statement
FROM dev ANTI JOIN prod USING (table_name, column_name)
UNION ALL
SELECT table_name, column_name, 'DROP', 'ALTER TABLE "APP_PROD"."' || table_name || '" DROP COLUMN "' || column_name || '";'
FROM prod ANTI JOIN dev USING (table_name, column_name)
UNION ALL
SELECT table_name, column_name, 'MODIFY',
    'ALTER TABLE "APP_PROD"."' || table_name || '" MODIFY ("' || column_name || '" ' || dev.type
    || CASE WHEN dev.nullable = prod.nullable THEN '' WHEN dev.nullable = 'N' THEN ' NOT NULL' ELSE ' NULL' END || ');'
FROM dev JOIN prod USING (table_name, column_name)
WHERE dev.type <> prod.type OR dev.nullable <> prod.nullable
