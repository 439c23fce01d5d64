WITH story AS (
  SELECT id, year(t) * 12 + month(t) - 1 AS moment, {{tokens(title)}} AS words
  FROM (SELECT id, title, make_timestamp(time * 1000000) AS t FROM {{clean_stories}} s WHERE time IS NOT NULL) s
),
held AS (
  SELECT word, moment, count(*) AS stories
  FROM (SELECT moment, unnest(list_distinct(words)) AS word FROM story) w
  WHERE NOT list_contains({{stop_words}}, word)
  GROUP BY word, moment
),
month_total AS (SELECT moment, count(*) AS n FROM story GROUP BY moment)
SELECT word, (moment // 12)::INTEGER AS year, (moment % 12 + 1)::INTEGER AS month, stories,
       (SELECT n FROM month_total m WHERE m.moment = h.moment)
       * coalesce((SELECT sum(p.stories) FROM held p WHERE p.word = h.word AND p.moment BETWEEN h.moment - 12 AND h.moment - 1), 0)::DOUBLE
       / (SELECT sum(n) FROM month_total m WHERE m.moment BETWEEN h.moment - 12 AND h.moment - 1) AS expected
FROM held h
