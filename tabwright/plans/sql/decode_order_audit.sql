-- Typed image columns of every decodable ORDERS log entry.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
decoded AS (
    SELECT audit_id, order_id, op, change_time,
           CASE WHEN regexp_full_match(raw_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(raw_customer_id AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_order_date AS TIMESTAMP) END AS order_date,
           raw_comment_text AS comment_text,
           CASE WHEN regexp_full_match(raw_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(raw_amount AS DECIMAL(18,2)) END AS amount
    FROM (
        SELECT audit_id, pk AS order_id, operation_type AS op, change_time, changed_data,
           NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 1), '') AS raw_customer_id,
           NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 2), '') AS raw_order_date,
           NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 3), '') AS raw_comment_text,
           NULLIF(regexp_extract(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$', 4), '') AS raw_amount
        FROM valid
        WHERE t_name = 'ORDERS' AND pk IS NOT NULL AND changed_data IS NOT NULL
          AND regexp_full_match(changed_data, '(?s)^customer_id=(.*), order_date=(.*), comment_text=(.*), amount=(.*)$')
    ) r
    WHERE (raw_customer_id IS NULL OR CASE WHEN regexp_full_match(raw_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(raw_customer_id AS BIGINT) END IS NOT NULL) AND (raw_order_date IS NULL OR CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_order_date AS TIMESTAMP) END IS NOT NULL) AND (raw_amount IS NULL OR CASE WHEN regexp_full_match(raw_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(raw_amount AS DECIMAL(18,2)) END IS NOT NULL)
)
SELECT audit_id, order_id, op AS operation_type, change_time, customer_id, order_date, comment_text, amount
FROM decoded
