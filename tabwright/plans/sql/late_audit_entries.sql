-- Entries whose change time is earlier than that of an entry with a smaller audit id.
SELECT audit_id, table_name, change_time, prior_max, epoch_us(prior_max) - epoch_us(change_time) AS lateness_us
FROM (
    SELECT audit_id, table_name, change_time,
           max(change_time) OVER (ORDER BY audit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT DISTINCT audit_id, table_name, change_time FROM audit_log WHERE audit_id IS NOT NULL AND change_time IS NOT NULL)
)
WHERE change_time < prior_max
