-- Tables whose column count or sorted name:type list differs.
WITH changed AS (
    SELECT d.table_name, d.n AS dev_columns, p.n AS prod_columns, d.s AS dev_structure, p.s AS prod_structure
    FROM (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_DEV') GROUP BY table_name) d JOIN (SELECT table_name, count(*) AS n, string_agg(column_name || ':' || data_type, ',' ORDER BY column_name) AS s
    FROM (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE owner = 'APP_PROD') GROUP BY table_name) p ON p.table_name = d.table_name
    WHERE d.n <> p.n OR d.s <> p.s
)
SELECT * FROM changed
