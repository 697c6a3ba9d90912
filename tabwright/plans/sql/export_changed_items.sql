WITH changed AS (
  SELECT DISTINCT TRY_CAST(trim(pk_value) AS BIGINT) AS order_item_id
  FROM audit_log
  WHERE change_time >= TIMESTAMP '2025-06-01 00:00:00' AND upper(trim(table_name)) = 'ORDER_ITEMS'
    AND operation_type IN ('I', 'U', 'D') AND regexp_full_match(trim(pk_value), '[+-]?[0-9]+')
)
SELECT k.order_item_id, i.order_item_id IS NOT NULL AS found, i.order_id, i.product_name, i.qty, i.created_at
FROM changed k LEFT JOIN shop_order_items i USING (order_item_id)
WHERE k.order_item_id IS NOT NULL
