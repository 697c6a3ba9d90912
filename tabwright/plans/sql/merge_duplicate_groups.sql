-- Groups that share their name with one of smaller id.
SELECT g.id, g.name, k.kept_id, (SELECT count(*) FROM students s WHERE s.group_id = g.id) AS students
FROM study_groups g JOIN (SELECT name, min(id) AS kept_id FROM study_groups GROUP BY name) k ON k.name = g.name
WHERE g.id <> k.kept_id
