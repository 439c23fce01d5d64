WITH active AS (
  SELECT DISTINCT author, year(moment) * 12 + month(moment) - 1 AS moment
  FROM (
    SELECT author, make_timestamp(time * 1000000) AS moment FROM {{clean_stories}} s
    UNION ALL
    SELECT author, make_timestamp(time * 1000000) FROM {{clean_comments}} c
  ) a
  WHERE author IS NOT NULL AND moment IS NOT NULL
),
joined AS (SELECT author, min(moment) AS first FROM active GROUP BY author)
SELECT (first // 12)::INTEGER AS year, (first % 12 + 1)::INTEGER AS month,
       (moment - first)::INTEGER AS months_later, count(*) AS users
FROM active JOIN joined USING (author)
GROUP BY first, moment
