-- Broken not-null and maximum-length rules of the shop tables.
SELECT 'shop_customers' AS table_name, customer_id AS pk, 'full_name' AS column_name, 'not_null' AS rule FROM shop_customers WHERE full_name IS NULL
UNION ALL SELECT 'shop_customers', customer_id, 'full_name', 'max_length' FROM shop_customers WHERE length(full_name) > 100
UNION ALL SELECT 'shop_orders', order_id, 'customer_id', 'not_null' FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'comment_text', 'max_length' FROM shop_orders WHERE length(comment_text) > 200
UNION ALL SELECT 'shop_order_items', order_item_id, 'order_id', 'not_null' FROM shop_order_items WHERE order_id IS NULL
UNION ALL SELECT 'shop_order_items', order_item_id, 'product_name', 'max_length' FROM shop_order_items WHERE length(product_name) > 100
