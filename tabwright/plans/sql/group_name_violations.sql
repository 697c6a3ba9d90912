-- Group names held by more than one group.
SELECT name, count(*) AS copies, list_sort(list(id)) AS ids FROM study_groups WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
