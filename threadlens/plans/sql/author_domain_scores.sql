SELECT author, domain, {{stats}}
FROM (
  SELECT s.author, d.domain, s.score AS value
  FROM {{story_domains}} d JOIN {{clean_stories}} s ON s.id = d.id
  WHERE s.score IS NOT NULL
) o
GROUP BY author, domain
