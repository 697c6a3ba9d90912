-- Even against odd order amounts.
SELECT even_count, odd_count,
       CASE WHEN even_count > odd_count THEN 'TRUE' WHEN odd_count > even_count THEN 'FALSE' ELSE 'EQUAL' END AS verdict
FROM (SELECT count(*) FILTER (WHERE amount % 2 = 0) AS even_count, count(*) FILTER (WHERE amount % 2 <> 0) AS odd_count FROM shop_orders)
