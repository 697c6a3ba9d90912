SELECT g.id, g.c_val AS stored, (SELECT count(*) FROM students s WHERE s.group_id = g.id)::BIGINT AS c_val
FROM study_groups g
