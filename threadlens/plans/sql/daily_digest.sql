SELECT date, rank::INTEGER AS rank, id, title, url, comments
FROM (
  SELECT date, s.id, s.title, s.url, comments,
         row_number() OVER (PARTITION BY date ORDER BY comments DESC, s.id) AS rank
  FROM (
    SELECT make_timestamp(c.time * 1000000)::DATE AS date, r.root_id, count(DISTINCT c.id) AS comments
    FROM {{clean_comments}} c JOIN {{comment_root_story}} r ON r.id = c.id
    WHERE c.time IS NOT NULL
    GROUP BY ALL
  ) d JOIN {{clean_stories}} s ON s.id = d.root_id
) ranked
WHERE rank <= 10
