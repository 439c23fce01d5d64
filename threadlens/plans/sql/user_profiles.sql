WITH s AS (SELECT * FROM {{clean_stories}} x WHERE author IS NOT NULL),
c AS (SELECT * FROM {{clean_comments}} y),
posts AS (
  SELECT author, time, 1 AS story, score, id FROM s
  UNION ALL
  SELECT author, time, 0, NULL, NULL FROM c WHERE author IS NOT NULL
),
totals AS (
  SELECT author, sum(story)::BIGINT AS stories, (count(*) - sum(story))::BIGINT AS comments,
         coalesce(sum(score), 0)::BIGINT AS points, min(time) AS first_active, max(time) AS last_active
  FROM posts GROUP BY author
),
best AS (
  SELECT author, id AS best_story FROM s WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY score DESC, id) = 1
),
hours AS (
  SELECT author, hour
  FROM (SELECT author, hour(make_timestamp(time * 1000000))::INTEGER AS hour FROM posts WHERE time IS NOT NULL) h
  GROUP BY author, hour QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, hour) = 1
),
domains AS (
  SELECT author, domain FROM s JOIN {{story_domains}} d USING (id)
  GROUP BY author, domain QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, domain) = 1
),
answered AS (
  SELECT i.author, count(*) AS replies
  FROM c JOIN (SELECT id, author FROM s UNION SELECT id, author FROM c) i ON c.parent = i.id
  WHERE c.author <> i.author GROUP BY i.author
)
SELECT author, stories, comments, points, best_story, domain, first_active, last_active, hour,
       coalesce(replies, 0) AS replies
FROM totals LEFT JOIN best USING (author) LEFT JOIN domains USING (author) LEFT JOIN hours USING (author)
LEFT JOIN answered USING (author)
