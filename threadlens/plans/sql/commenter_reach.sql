SELECT commenter, sum(n)::BIGINT AS comments, count(story_author)::BIGINT AS authors,
       max(CASE WHEN story_author IS NOT NULL THEN n END)::DOUBLE / sum(n) AS top_author_share
FROM (
  SELECT author_1 AS commenter, author AS story_author, count(*) AS n
  FROM {{story_comment_pairs}}
  WHERE author_1 IS NOT NULL
  GROUP BY author_1, author
) p
GROUP BY commenter
