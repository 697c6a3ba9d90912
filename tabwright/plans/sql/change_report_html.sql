-- The one-line HTML change report from 2025-05-01 00:00:00.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
t(table_name, ord) AS (VALUES ('CUSTOMERS', 0), ('ORDERS', 1), ('ORDER_ITEMS', 2)),
c AS (
    SELECT t_name, count(*) FILTER (WHERE operation_type = 'I') AS i, count(*) FILTER (WHERE operation_type = 'U') AS u,
           count(*) FILTER (WHERE operation_type = 'D') AS d
    FROM valid WHERE change_time >= TIMESTAMP '2025-05-01 00:00:00' GROUP BY t_name
)
SELECT TIMESTAMP '2025-05-01 00:00:00' AS report_start,
       '<html><head><title>Change report</title></head><body><h1>Change report from 2025-05-01 00:00:00</h1>'
       || '<table border="1" cellspacing="0" cellpadding="4"><tr><th>Table</th><th>INSERT</th><th>UPDATE</th><th>DELETE</th></tr>'
       || string_agg('<tr><td>' || t.table_name || '</td><td>' || coalesce(i, 0) || '</td><td>' || coalesce(u, 0) || '</td><td>' || coalesce(d, 0) || '</td></tr>', '' ORDER BY t.ord)
       || '</table></body></html>' AS report_html
FROM t LEFT JOIN c ON c.t_name = t.table_name
