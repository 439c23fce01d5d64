SELECT author_1 AS commenter, author, count(*)::BIGINT AS comments, count(DISTINCT id)::BIGINT AS stories
FROM {{story_comment_pairs}}
WHERE author_1 IS NOT NULL AND author IS NOT NULL
GROUP BY author_1, author
