SELECT c.customer_id, c.full_name, c.status_code
FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
  AND c.customer_id NOT IN (SELECT o.customer_id FROM shop_orders o WHERE o.order_date >= TIMESTAMP '2025-04-01 00:00:00')
