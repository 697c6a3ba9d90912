-- Valid log entries once per audit id, with normalised table, parsed key and day.
SELECT DISTINCT audit_id, upper(trim(table_name)) AS table_name, TRY_CAST(trim(pk_value) AS BIGINT) AS pk,
       operation_type, changed_data, change_time, CAST(change_time AS DATE) AS change_date
FROM audit_log
WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
  AND operation_type IN ('I', 'U', 'D')
  AND regexp_full_match(trim(pk_value), '[+-]?[0-9]+') AND TRY_CAST(trim(pk_value) AS BIGINT) IS NOT NULL
  AND changed_data IS NOT NULL AND change_time IS NOT NULL
