SELECT domain, {{stats}}
FROM (
  SELECT d.domain, s.score AS value
  FROM {{story_domains}} d JOIN {{clean_stories}} s ON s.id = d.id
) o
WHERE value IS NOT NULL
GROUP BY domain
