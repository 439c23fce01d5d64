SELECT year, month, {{stats}}
FROM (
  SELECT c.year, c.month, s.score AS value
  FROM {{story_calendar}} c JOIN {{clean_stories}} s ON s.id = c.id
) o
WHERE value IS NOT NULL
GROUP BY year, month
