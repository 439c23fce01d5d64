SELECT id, count(DISTINCT author_1)::BIGINT AS commenters
FROM {{story_comment_pairs}}
GROUP BY id
