-- One INSERT statement per customer row.
SELECT customer_id,
       'INSERT INTO shop_customers (customer_id, full_name, status_code, created_at) VALUES ('
       || coalesce(CAST(customer_id AS VARCHAR), 'NULL') || ', '
       || coalesce('''' || replace(full_name, '''', '''''') || '''', 'NULL') || ', '
       || coalesce(CAST(status_code AS VARCHAR), 'NULL') || ', '
       || coalesce('TIMESTAMP ''' || strftime(created_at, '%Y-%m-%d %H:%M:%S') || '''', 'NULL') || ');' AS statement
FROM shop_customers
