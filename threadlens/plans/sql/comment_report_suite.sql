WITH p AS (SELECT * FROM {{load_pair_extract}}),
obs AS (
  SELECT 'comments/scores_by_author' AS report, author_1 AS key, score AS value FROM p
  UNION ALL
  SELECT 'content/word/scores_by_word_comment', w, score FROM (
    SELECT unnest(list_distinct({{tokens(text_1)}})) AS w, score FROM p WHERE score IS NOT NULL AND text_1 <> '')
  WHERE NOT list_contains({{stop_words}}, w)
  UNION ALL
  SELECT 'content/trigrams/scores_by_comment_trigrams', unnest({{runs_of(_t)}}), score
  FROM (SELECT score, {{tokens(text_1)}} AS _t FROM p WHERE score IS NOT NULL AND text_1 <> '') z
)
SELECT report, key, {{stats}}
FROM obs
WHERE value IS NOT NULL
GROUP BY report, key
