SELECT depth, {{stats}}
FROM (
  SELECT coalesce(t.max_depth, 0)::INTEGER AS depth, s.score AS value
  FROM {{clean_stories}} s JOIN {{thread_sizes}} t ON t.id = s.id
  WHERE s.score IS NOT NULL
) o
GROUP BY depth
