-- Hourly counts per table and operation, each audit id once.
SELECT date_trunc('hour', change_time) AS window_start, t_name AS table_name, operation_type, count(*) AS changes
FROM (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name, operation_type, change_time FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS') AND operation_type IN ('I', 'U', 'D') AND change_time IS NOT NULL
)
GROUP BY ALL
