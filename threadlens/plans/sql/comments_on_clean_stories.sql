SELECT c.*
FROM {{clean_comments}} c
WHERE c.parent IN (SELECT id FROM {{clean_stories}})
