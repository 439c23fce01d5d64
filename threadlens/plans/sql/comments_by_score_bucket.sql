SELECT score_bucket, {{stats}}
FROM (
  SELECT b.score_bucket, s.descendants AS value
  FROM {{clean_stories}} s JOIN {{story_score_buckets}} b ON b.id = s.id
) o
WHERE value IS NOT NULL
GROUP BY score_bucket
