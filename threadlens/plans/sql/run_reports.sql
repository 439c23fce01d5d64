WITH s AS (SELECT * FROM {{clean_stories}}),
p AS (SELECT * FROM {{story_comment_pairs}}),
obs AS (
  SELECT 'comments/scores_by_author' AS report, author_1 AS key, score AS value FROM p
  UNION ALL
  SELECT 'content/word/scores_by_word_comment', w, score FROM (
    SELECT unnest(list_distinct({{tokens(text_1)}})) AS w, score FROM p WHERE score IS NOT NULL AND text_1 <> '')
  WHERE NOT list_contains({{stop_words}}, w)
  UNION ALL
  SELECT 'content/trigrams/scores_by_comment_trigrams', unnest({{runs_of(_t)}}), score
  FROM (SELECT score, {{tokens(text_1)}} AS _t FROM p WHERE score IS NOT NULL AND text_1 <> '') z
  UNION ALL
  SELECT 'content/trigrams/scores_by_text_trigrams' AS report, unnest({{runs_of(_t)}}) AS key, score AS value
  FROM (SELECT score, {{tokens(text)}} AS _t FROM s WHERE score IS NOT NULL AND text <> '') x
  UNION ALL
  SELECT 'content/trigrams/scores_by_title_trigrams', unnest({{runs_of(_t)}}), score
  FROM (SELECT score, {{tokens(title)}} AS _t FROM s WHERE score IS NOT NULL AND title IS NOT NULL) y
  UNION ALL
  SELECT 'content/word/scores_by_word_text', w, score FROM (
    SELECT unnest(list_distinct({{tokens(text)}})) AS w, score FROM s WHERE score IS NOT NULL AND text <> '')
  WHERE NOT list_contains({{stop_words}}, w)
  UNION ALL
  SELECT 'content/word/scores_by_word_title', w, score FROM (
    SELECT unnest(list_distinct({{tokens(title)}})) AS w, score FROM s WHERE score IS NOT NULL AND title IS NOT NULL)
  WHERE NOT list_contains({{stop_words}}, w)
  UNION ALL
  SELECT 'story/comments_by_score_bucket',
         CASE WHEN score IS NULL THEN NULL WHEN score >= 5000 THEN 'over_5000' WHEN score >= 2500 THEN '2500_5000'
              WHEN score >= 1000 THEN '1000_2500' WHEN score >= 500 THEN '500_1000' WHEN score >= 250 THEN '250_500'
              WHEN score >= 100 THEN '100_250' WHEN score >= 50 THEN '50_100' WHEN score >= 25 THEN '25_50'
              WHEN score >= 10 THEN '10_25' ELSE 'under_10' END, descendants
  FROM s
  UNION ALL
  SELECT 'story/scores_by_domain', regexp_extract(url, '^(?:https?://)?(?:www\.)?([^:/\n?]+)', 1), score
  FROM s WHERE starts_with(url, 'http')
  UNION ALL
  SELECT 'story/scores_by_author', author, score FROM s
  UNION ALL
  SELECT 'time/scores_by_year_month',
         year(make_timestamp(time * 1000000))::VARCHAR || '-' || month(make_timestamp(time * 1000000))::VARCHAR, score
  FROM s WHERE time IS NOT NULL
  UNION ALL
  SELECT 'time/scores_by_year', year(make_timestamp(time * 1000000))::VARCHAR, score FROM s WHERE time IS NOT NULL
  UNION ALL
  SELECT 'time/scores_by_month', month(make_timestamp(time * 1000000))::VARCHAR, score FROM s WHERE time IS NOT NULL
  UNION ALL
  SELECT 'time/scores_by_day', day(make_timestamp(time * 1000000))::VARCHAR, score FROM s WHERE time IS NOT NULL
  UNION ALL
  SELECT 'time/scores_by_hour', hour(make_timestamp(time * 1000000))::VARCHAR, score FROM s WHERE time IS NOT NULL
)
SELECT report, key, {{stats}}
FROM obs
WHERE value IS NOT NULL
GROUP BY report, key
