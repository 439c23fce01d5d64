SELECT id, 'title' AS field, {{tokens(title)}} AS tokens FROM {{clean_stories}} WHERE title IS NOT NULL
UNION ALL
SELECT id, 'text' AS field, {{tokens(text)}} AS tokens FROM {{clean_stories}} WHERE text IS NOT NULL
