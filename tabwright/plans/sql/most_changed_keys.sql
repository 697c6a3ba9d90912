-- Ten most changed keys per shop table, ties to the smaller key.
WITH valid AS (
    SELECT DISTINCT audit_id, upper(trim(table_name)) AS t_name,
           CASE WHEN regexp_full_match(trim(pk_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(pk_value) AS BIGINT) END AS pk,
           operation_type, changed_data, change_time
    FROM audit_log
    WHERE upper(trim(table_name)) IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
      AND operation_type IN ('I', 'U', 'D')
),
counts AS (SELECT t_name AS table_name, pk, count(*) AS changes FROM valid WHERE pk IS NOT NULL GROUP BY t_name, pk)
SELECT table_name, CAST(rank AS INTEGER) AS rank, pk, changes FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY changes DESC, pk) AS rank FROM counts
) WHERE rank <= 10
