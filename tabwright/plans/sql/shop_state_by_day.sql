-- Every day's tables restored and counted.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
dec_customers AS (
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
dec_orders AS (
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
dec_order_items AS (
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
days AS (
    SELECT DISTINCT CAST(change_time AS DATE) AS day FROM (SELECT change_time FROM dec_customers UNION ALL SELECT change_time FROM dec_orders UNION ALL SELECT change_time FROM dec_order_items)
    WHERE change_time IS NOT NULL
),
customers_then AS (
    SELECT d.day, f.op AS op, f.amount FROM days d JOIN LATERAL (
        SELECT customer_id, arg_min(op, (change_time, audit_id)) AS op, arg_min(coalesce(NULL, 0), (change_time, audit_id)) AS amount FROM dec_customers WHERE change_time >= d.day + 1 GROUP BY customer_id
    ) f ON true WHERE f.op <> 'I'
    UNION ALL
    SELECT d.day, 'now', NULL FROM days d, shop_customers c WHERE NOT EXISTS (SELECT 1 FROM dec_customers e WHERE e.customer_id = c.customer_id AND e.change_time >= d.day + 1)
),
orders_then AS (
    SELECT d.day, f.op AS op, f.amount FROM days d JOIN LATERAL (
        SELECT order_id, arg_min(op, (change_time, audit_id)) AS op, arg_min(coalesce(amount, 0), (change_time, audit_id)) AS amount FROM dec_orders WHERE change_time >= d.day + 1 GROUP BY order_id
    ) f ON true WHERE f.op <> 'I'
    UNION ALL
    SELECT d.day, 'now', c.amount FROM days d, shop_orders c WHERE NOT EXISTS (SELECT 1 FROM dec_orders e WHERE e.order_id = c.order_id AND e.change_time >= d.day + 1)
),
order_items_then AS (
    SELECT d.day, f.op AS op, f.amount FROM days d JOIN LATERAL (
        SELECT order_item_id, arg_min(op, (change_time, audit_id)) AS op, arg_min(coalesce(NULL, 0), (change_time, audit_id)) AS amount FROM dec_order_items WHERE change_time >= d.day + 1 GROUP BY order_item_id
    ) f ON true WHERE f.op <> 'I'
    UNION ALL
    SELECT d.day, 'now', NULL FROM days d, shop_order_items c WHERE NOT EXISTS (SELECT 1 FROM dec_order_items e WHERE e.order_item_id = c.order_item_id AND e.change_time >= d.day + 1)
)
SELECT day, (SELECT count(*) FROM customers_then t WHERE t.day = d.day) AS customers, (SELECT count(*) FROM orders_then t WHERE t.day = d.day) AS orders,
       (SELECT count(*) FROM order_items_then t WHERE t.day = d.day) AS items,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) FROM orders_then t WHERE t.day = d.day) AS total_amount
FROM days d
