-- Typed image columns of every decodable CUSTOMERS log entry.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
decoded AS (
    SELECT audit_id, customer_id, op, change_time,
           raw_full_name AS full_name,
           CASE WHEN regexp_full_match(raw_status_code, '[+-]?[0-9]+') THEN TRY_CAST(raw_status_code AS BIGINT) END AS status_code,
           CASE WHEN regexp_full_match(raw_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_created_at AS TIMESTAMP) END AS created_at
    FROM (
        SELECT audit_id, pk AS customer_id, operation_type AS op, change_time, changed_data,
           NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 1), '') AS raw_full_name,
           NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 2), '') AS raw_status_code,
           NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 3), '') AS raw_created_at
        FROM valid
        WHERE t_name = 'CUSTOMERS' AND pk IS NOT NULL AND changed_data IS NOT NULL
          AND regexp_full_match(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$')
    ) r
    WHERE (raw_status_code IS NULL OR CASE WHEN regexp_full_match(raw_status_code, '[+-]?[0-9]+') THEN TRY_CAST(raw_status_code AS BIGINT) END IS NOT NULL) AND (raw_created_at IS NULL OR CASE WHEN regexp_full_match(raw_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_created_at AS TIMESTAMP) END IS NOT NULL)
)
SELECT audit_id, customer_id, op AS operation_type, change_time, full_name, status_code, created_at
FROM decoded
