SELECT author, {{stats}}
FROM (SELECT author, score AS value FROM {{clean_stories}}) o
WHERE value IS NOT NULL
GROUP BY author
