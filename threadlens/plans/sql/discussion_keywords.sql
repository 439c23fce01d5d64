WITH talk AS (
  SELECT r.root_id, c.id, {{tokens(c.text)}} AS words
  FROM {{clean_comments}} c JOIN {{comment_root_story}} r USING (id)
  WHERE r.root_id IN (SELECT id FROM {{clean_stories}} s)
),
sizes AS (SELECT root_id, count(*) AS n FROM talk GROUP BY root_id),
used AS (
  SELECT root_id, word, count(*) AS f
  FROM (SELECT root_id, unnest(list_distinct(words)) AS word FROM talk) w
  WHERE NOT list_contains({{stop_words}}, word)
  GROUP BY root_id, word
),
weighed AS (
  SELECT root_id, word, f, (f::HUGEINT * m) AS share, (sum(f) OVER (PARTITION BY word) * n)::HUGEINT AS expected
  FROM used JOIN sizes USING (root_id), (SELECT count(*) AS m FROM talk) t
)
SELECT root_id AS id, (row_number() OVER (
         PARTITION BY root_id ORDER BY round(f * ln(share::DOUBLE / expected), 9) DESC, word))::INTEGER AS rank,
       word, f AS comments, f * ln(share::DOUBLE / expected) AS weight
FROM weighed WHERE share > expected
QUALIFY rank <= 10
