-- Valid changes and distinct keys per day, table and operation.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
)
SELECT CAST(change_time AS DATE) AS change_date, t_name AS table_name, operation_type,
       count(*) AS changes, count(DISTINCT pk) AS distinct_keys
FROM valid WHERE pk IS NOT NULL AND change_time IS NOT NULL
GROUP BY ALL
