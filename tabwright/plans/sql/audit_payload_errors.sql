-- Shop log entries whose key or payload cannot be decoded, with the first failed check.
WITH rows AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name, pk_value, operation_type, changed_data
    FROM audit_log WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
), checked AS (
    SELECT *,
        CASE
            WHEN operation_type IS NULL OR operation_type NOT IN ('I', 'U', 'D') THEN 'bad operation'
            WHEN NOT coalesce(regexp_full_match(trim(pk_value), '[+-]?[0-9]+') AND TRY_CAST(trim(pk_value) AS BIGINT) IS NOT NULL, false) THEN 'bad key'
            WHEN changed_data IS NULL THEN 'missing payload'
            WHEN NOT (CASE t_name WHEN 'CUSTOMERS' THEN regexp_full_match(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$') WHEN 'ORDERS' THEN regexp_full_match(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$') ELSE regexp_full_match(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$') END) THEN 'missing label'
            WHEN NOT (CASE t_name WHEN 'CUSTOMERS' THEN (NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 2), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 2), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 2), '') AS BIGINT) END IS NOT NULL) AND (NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 3), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 3), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^full_name=(.*), status_code=(.*), created_at=(.*)$', 3), '') AS TIMESTAMP) END IS NOT NULL) WHEN 'ORDERS' THEN (NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 1), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 1), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 1), '') AS BIGINT) END IS NOT NULL) AND (NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 2), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 2), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 2), '') AS TIMESTAMP) END IS NOT NULL) AND (NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 4), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 4), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 4), '') AS DECIMAL(18,2)) END IS NOT NULL) ELSE (NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 1), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 1), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 1), '') AS BIGINT) END IS NOT NULL) AND (NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 3), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 3), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 3), '') AS BIGINT) END IS NOT NULL) AND (NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 4), '') IS NULL OR CASE WHEN regexp_full_match(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 4), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 4), '') AS TIMESTAMP) END IS NOT NULL) END) THEN 'unparsable value'
        END AS reason
    FROM rows
)
SELECT audit_id, t_name AS table_name, pk_value, operation_type, reason FROM checked WHERE reason IS NOT NULL
