SELECT word, {{stats}}
FROM (
  SELECT unnest(list_distinct({{tokens(title)}})) AS word, score AS value
  FROM {{clean_stories}}
  WHERE score IS NOT NULL
) w
WHERE NOT list_contains({{stop_words}}, word)
GROUP BY word
