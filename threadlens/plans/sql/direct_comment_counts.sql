SELECT s.id, coalesce(c.n, 0)::BIGINT AS direct_comments, s.descendants
FROM {{clean_stories}} s
LEFT JOIN (SELECT id, count(*) AS n FROM {{story_comment_pairs}} GROUP BY id) c ON c.id = s.id
