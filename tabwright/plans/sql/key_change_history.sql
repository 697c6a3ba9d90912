-- Ordered operation letters of every logged key with its first and last change.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
)
SELECT t_name AS table_name, pk, string_agg(operation_type, '' ORDER BY change_time, audit_id) AS ops,
       count(*) AS entries, min(change_time) AS first_change, max(change_time) AS last_change
FROM valid WHERE pk IS NOT NULL AND change_time IS NOT NULL
GROUP BY t_name, pk
