-- Product names in code-point order, numbered from 1.
SELECT row_number() OVER (ORDER BY product_name) AS prod_id, product_name AS prod_name, count(*) AS items
FROM shop_order_items WHERE product_name IS NOT NULL GROUP BY product_name
