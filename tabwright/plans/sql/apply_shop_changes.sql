-- Log entries of the clean-up at 2025-07-01 00:00:00.
WITH entries AS (
    SELECT 'CUSTOMERS' AS table_name, CAST(customer_id AS VARCHAR) AS pk_value,
           'full_name=' || full_name || ', status_code=, created_at=' || coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS changed_data, 'U' AS operation_type
    FROM shop_customers WHERE status_code IS NULL
    UNION ALL
    SELECT 'ORDERS', CAST((SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY customer_id) AS VARCHAR),
           'customer_id=' || customer_id || ', order_date=2025-07-01 00:00:00, comment_text=, amount=.5', 'I'
    FROM shop_customers WHERE status_code IS NULL
    UNION ALL
    SELECT 'ORDER_ITEMS', CAST(order_item_id AS VARCHAR),
           'order_id=' || order_id || ', product_name=' || coalesce(product_name, '') || ', qty=, created_at=' || coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), ''), 'D'
    FROM shop_order_items WHERE qty IS NULL
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log) + row_number() OVER (ORDER BY table_name, pk_value) AS audit_id,
       table_name, pk_value, changed_data, operation_type, TIMESTAMP '2025-07-01 00:00:00' AS change_time
FROM entries
