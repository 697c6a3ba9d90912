-- Entries that the key's next entry, or the current row after the last one, contradicts.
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
)
SELECT * FROM (
SELECT d.audit_id, 'CUSTOMERS' AS table_name, d.customer_id AS pk, d.next_id AS next_audit_id,
       CASE WHEN d.op <> 'D' AND NOT (CASE WHEN d.next_id IS NULL THEN c.customer_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'LOST'
            WHEN d.op = 'D' AND (CASE WHEN d.next_id IS NULL THEN c.customer_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'UNLOGGED'
            WHEN d.op = 'I' AND (coalesce(d.full_name, '') IS DISTINCT FROM coalesce(CASE WHEN d.next_id IS NULL THEN c.full_name ELSE x.full_name END, '') OR d.status_code IS DISTINCT FROM CASE WHEN d.next_id IS NULL THEN c.status_code ELSE x.status_code END OR date_trunc('second', d.created_at) IS DISTINCT FROM date_trunc('second', CASE WHEN d.next_id IS NULL THEN c.created_at ELSE x.created_at END)) THEN 'CHANGED' END AS problem
    FROM (SELECT *, lead(audit_id) OVER (PARTITION BY customer_id ORDER BY change_time, audit_id) AS next_id FROM dec_customers WHERE change_time IS NOT NULL) d
    LEFT JOIN dec_customers x ON x.audit_id = d.next_id
    LEFT JOIN shop_customers c ON c.customer_id = d.customer_id
UNION ALL
SELECT d.audit_id, 'ORDERS' AS table_name, d.order_id AS pk, d.next_id AS next_audit_id,
       CASE WHEN d.op <> 'D' AND NOT (CASE WHEN d.next_id IS NULL THEN c.order_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'LOST'
            WHEN d.op = 'D' AND (CASE WHEN d.next_id IS NULL THEN c.order_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'UNLOGGED'
            WHEN d.op = 'I' AND (d.customer_id IS DISTINCT FROM CASE WHEN d.next_id IS NULL THEN c.customer_id ELSE x.customer_id END OR date_trunc('second', d.order_date) IS DISTINCT FROM date_trunc('second', CASE WHEN d.next_id IS NULL THEN c.order_date ELSE x.order_date END) OR coalesce(d.comment_text, '') IS DISTINCT FROM coalesce(CASE WHEN d.next_id IS NULL THEN c.comment_text ELSE x.comment_text END, '') OR d.amount IS DISTINCT FROM CASE WHEN d.next_id IS NULL THEN c.amount ELSE x.amount END) THEN 'CHANGED' END AS problem
    FROM (SELECT *, lead(audit_id) OVER (PARTITION BY order_id ORDER BY change_time, audit_id) AS next_id FROM dec_orders WHERE change_time IS NOT NULL) d
    LEFT JOIN dec_orders x ON x.audit_id = d.next_id
    LEFT JOIN shop_orders c ON c.order_id = d.order_id
UNION ALL
SELECT d.audit_id, 'ORDER_ITEMS' AS table_name, d.order_item_id AS pk, d.next_id AS next_audit_id,
       CASE WHEN d.op <> 'D' AND NOT (CASE WHEN d.next_id IS NULL THEN c.order_item_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'LOST'
            WHEN d.op = 'D' AND (CASE WHEN d.next_id IS NULL THEN c.order_item_id IS NOT NULL ELSE x.op <> 'I' END) THEN 'UNLOGGED'
            WHEN d.op = 'I' AND (d.order_id IS DISTINCT FROM CASE WHEN d.next_id IS NULL THEN c.order_id ELSE x.order_id END OR coalesce(d.product_name, '') IS DISTINCT FROM coalesce(CASE WHEN d.next_id IS NULL THEN c.product_name ELSE x.product_name END, '') OR d.qty IS DISTINCT FROM CASE WHEN d.next_id IS NULL THEN c.qty ELSE x.qty END OR date_trunc('second', d.created_at) IS DISTINCT FROM date_trunc('second', CASE WHEN d.next_id IS NULL THEN c.created_at ELSE x.created_at END)) THEN 'CHANGED' END AS problem
    FROM (SELECT *, lead(audit_id) OVER (PARTITION BY order_item_id ORDER BY change_time, audit_id) AS next_id FROM dec_order_items WHERE change_time IS NOT NULL) d
    LEFT JOIN dec_order_items x ON x.audit_id = d.next_id
    LEFT JOIN shop_order_items c ON c.order_item_id = d.order_item_id
) WHERE problem IS NOT NULL
