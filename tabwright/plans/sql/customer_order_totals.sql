-- Orders, order value, item lines and quantity per customer.
WITH per_order AS (
    SELECT o.order_id, o.customer_id, o.amount, count(i.order_item_id) AS items, sum(i.qty) AS qty
    FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.order_id
    GROUP BY o.order_id, o.customer_id, o.amount
)
SELECT c.customer_id, c.full_name, count(p.order_id) AS orders,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(p.items), 0) AS BIGINT) AS items, CAST(coalesce(sum(p.qty), 0) AS BIGINT) AS total_qty
FROM shop_customers c LEFT JOIN per_order p ON p.customer_id = c.customer_id
GROUP BY c.customer_id, c.full_name
