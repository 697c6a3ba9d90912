-- Item lines, quantity and distinct products per order.
SELECT o.order_id, o.customer_id, count(i.order_item_id) AS items, CAST(coalesce(sum(i.qty), 0) AS BIGINT) AS total_qty,
       count(DISTINCT i.product_name) AS distinct_products
FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.order_id
GROUP BY o.order_id, o.customer_id
