SELECT score_bucket, {{stats}}
FROM (
  SELECT b.score_bucket, l.last_time - s.time AS value
  FROM {{clean_stories}} s
  JOIN {{story_score_buckets}} b ON b.id = s.id
  JOIN (
    SELECT r.root_id, max(c.time) AS last_time
    FROM {{comment_root_story}} r
    JOIN (SELECT DISTINCT id, time FROM comments) c ON c.id = r.id
    WHERE r.root_id IS NOT NULL AND c.time IS NOT NULL
    GROUP BY r.root_id
  ) l ON l.root_id = s.id
  WHERE s.time IS NOT NULL
) o
GROUP BY score_bucket
