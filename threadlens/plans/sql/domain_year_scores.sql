SELECT domain, year, {{stats}}
FROM (
  SELECT d.domain, year(make_timestamp(s.time * 1000000))::INTEGER AS year, s.score AS value
  FROM {{story_domains}} d JOIN {{clean_stories}} s ON s.id = d.id
  WHERE s.time IS NOT NULL AND s.score IS NOT NULL
) o
GROUP BY domain, year
