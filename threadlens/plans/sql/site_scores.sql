SELECT site, {{stats}}
FROM (
  SELECT regexp_replace(lower(d.domain), '^www\.', '') AS site, s.score AS value
  FROM {{story_domains}} d JOIN {{clean_stories}} s ON s.id = d.id
  WHERE s.score IS NOT NULL
) o
GROUP BY site
