-- Typed image columns of every decodable ORDER_ITEMS log entry.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
decoded AS (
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
SELECT audit_id, order_item_id, op AS operation_type, change_time, order_id, product_name, qty, created_at
FROM decoded
