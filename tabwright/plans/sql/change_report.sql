-- I/U/D counts per shop table for changes from 2025-05-01 00:00:00.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
t(table_name, ord) AS (VALUES ('CUSTOMERS', 0), ('ORDERS', 1), ('ORDER_ITEMS', 2)),
c AS (
    SELECT t_name, count(*) FILTER (WHERE operation_type = 'I') AS i, count(*) FILTER (WHERE operation_type = 'U') AS u,
           count(*) FILTER (WHERE operation_type = 'D') AS d
    FROM valid WHERE change_time >= TIMESTAMP '2025-05-01 00:00:00' GROUP BY t_name
)
SELECT t.table_name, coalesce(i, 0) AS inserts, coalesce(u, 0) AS updates, coalesce(d, 0) AS deletes
FROM t LEFT JOIN c ON c.t_name = t.table_name
