WITH said AS (
  SELECT DISTINCT id, author AS commenter, time
  FROM (SELECT * FROM comments UNION ALL SELECT * FROM comment_feed) c
  WHERE dead IS NOT true AND text <> 'None' AND author IS NOT NULL AND time IS NOT NULL
),
marked AS (
  SELECT *, coalesce(time - lag(time) OVER w >= 3600, true)::INTEGER AS opens
  FROM said WINDOW w AS (PARTITION BY commenter ORDER BY time, id)
),
burst AS (SELECT *, sum(opens) OVER (PARTITION BY commenter ORDER BY time, id) AS number FROM marked)
SELECT commenter, min(time) AS started, max(time) AS ended, count(*) AS comments
FROM burst GROUP BY commenter, number
