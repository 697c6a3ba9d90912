-- Invalid log rows per normalised table name and first failed rule.
WITH checked AS (
    SELECT audit_id, upper(trim(table_name)) AS t_name,
        CASE
            WHEN NOT coalesce(upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS'), false) THEN 'unknown table'
            WHEN NOT coalesce(operation_type IN ('I', 'U', 'D'), false) THEN 'bad operation'
            WHEN NOT coalesce(regexp_full_match(trim(pk_value), '[+-]?[0-9]+') AND TRY_CAST(trim(pk_value) AS BIGINT) IS NOT NULL, false) THEN 'bad key'
            WHEN changed_data IS NULL THEN 'missing payload'
            WHEN change_time IS NULL THEN 'missing change time'
        END AS reason
    FROM audit_log
)
SELECT t_name AS table_name, reason, count(*) AS rows, count(DISTINCT audit_id) AS distinct_ids
FROM checked WHERE reason IS NOT NULL
GROUP BY t_name, reason
