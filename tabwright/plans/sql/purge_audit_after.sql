-- Log rows kept by a purge at 2025-04-01 00:00:00 (copies and invalid rows kept).
SELECT audit_id, table_name, pk_value, changed_data, operation_type, change_time
FROM audit_log
WHERE change_time IS NULL OR change_time <= TIMESTAMP '2025-04-01 00:00:00'
