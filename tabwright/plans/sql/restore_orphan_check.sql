-- Rows of the shop restored at 2025-04-01 whose parent row is missing.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
d_rc AS (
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
),
f_rc AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_time, audit_id) AS rn FROM d_rc WHERE change_time > TIMESTAMP '2025-04-01 00:00:00') WHERE rn = 1
),
rc AS (
    SELECT customer_id, full_name, status_code, created_at FROM shop_customers WHERE customer_id NOT IN (SELECT customer_id FROM f_rc)
    UNION ALL
    SELECT customer_id, full_name, status_code, created_at FROM f_rc WHERE op <> 'I'
),
d_ro AS (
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
),
f_ro AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_time, audit_id) AS rn FROM d_ro WHERE change_time > TIMESTAMP '2025-04-01 00:00:00') WHERE rn = 1
),
ro AS (
    SELECT order_id, customer_id, order_date, comment_text, amount FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM f_ro)
    UNION ALL
    SELECT order_id, customer_id, order_date, comment_text, amount FROM f_ro WHERE op <> 'I'
),
d_ri AS (
    SELECT audit_id, order_item_id, op, change_time,
           CASE WHEN regexp_full_match(raw_order_id, '[+-]?[0-9]+') THEN TRY_CAST(raw_order_id AS BIGINT) END AS order_id,
           raw_product_name AS product_name,
           CASE WHEN regexp_full_match(raw_qty, '[+-]?[0-9]+') THEN TRY_CAST(raw_qty AS BIGINT) END AS qty,
           CASE WHEN regexp_full_match(raw_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_created_at AS TIMESTAMP) END AS created_at
    FROM (
        SELECT audit_id, pk AS order_item_id, operation_type AS op, change_time, changed_data,
           NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 1), '') AS raw_order_id,
           NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 2), '') AS raw_product_name,
           NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 3), '') AS raw_qty,
           NULLIF(regexp_extract(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$', 4), '') AS raw_created_at
        FROM valid
        WHERE t_name = 'ORDER_ITEMS' AND pk IS NOT NULL AND changed_data IS NOT NULL
          AND regexp_full_match(changed_data, '(?s)^order_id=(.*), product_name=(.*), qty=(.*), created_at=(.*)$')
    ) r
    WHERE (raw_order_id IS NULL OR CASE WHEN regexp_full_match(raw_order_id, '[+-]?[0-9]+') THEN TRY_CAST(raw_order_id AS BIGINT) END IS NOT NULL) AND (raw_qty IS NULL OR CASE WHEN regexp_full_match(raw_qty, '[+-]?[0-9]+') THEN TRY_CAST(raw_qty AS BIGINT) END IS NOT NULL) AND (raw_created_at IS NULL OR CASE WHEN regexp_full_match(raw_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(raw_created_at AS TIMESTAMP) END IS NOT NULL)
),
f_ri AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY change_time, audit_id) AS rn FROM d_ri WHERE change_time > TIMESTAMP '2025-04-01 00:00:00') WHERE rn = 1
),
ri AS (
    SELECT order_item_id, order_id, product_name, qty, created_at FROM shop_order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM f_ri)
    UNION ALL
    SELECT order_item_id, order_id, product_name, qty, created_at FROM f_ri WHERE op <> 'I'
),
orphans AS (
    SELECT 'ORDERS' AS table_name, order_id AS pk, customer_id AS parent_id FROM ro
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM rc)
    UNION ALL
    SELECT 'ORDER_ITEMS', order_item_id, order_id FROM ri
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ro)
)
SELECT * FROM orphans
