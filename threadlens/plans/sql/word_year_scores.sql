SELECT word, year, {{stats}}
FROM (
  SELECT unnest(list_distinct({{tokens(title)}})) AS word,
         year(make_timestamp(time * 1000000))::INTEGER AS year, score AS value
  FROM {{clean_stories}}
  WHERE score IS NOT NULL AND time IS NOT NULL
) w
WHERE NOT list_contains({{stop_words}}, word)
GROUP BY word, year
