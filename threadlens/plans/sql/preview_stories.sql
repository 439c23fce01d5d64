SELECT DISTINCT * FROM stories
WHERE id IN (SELECT DISTINCT id FROM stories ORDER BY id LIMIT 20)
