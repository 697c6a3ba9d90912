-- Order items whose order does not exist.
SELECT order_item_id, order_id FROM shop_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
