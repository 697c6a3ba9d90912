-- Null or repeated audit ids, with copy counts and whether all copies agree.
SELECT a.audit_id, a.copies, d.variants = 1 AS identical
FROM (SELECT audit_id, count(*) AS copies FROM audit_log GROUP BY audit_id HAVING count(*) > 1 OR audit_id IS NULL) a
JOIN (SELECT audit_id, count(*) AS variants FROM (SELECT DISTINCT * FROM audit_log) GROUP BY audit_id) d
  ON a.audit_id IS NOT DISTINCT FROM d.audit_id
