SELECT word, {{stats}}
FROM (
  SELECT unnest(list_distinct({{tokens(text)}})) AS word, score AS value
  FROM {{clean_stories}}
  WHERE score IS NOT NULL AND text <> ''
) w
WHERE NOT list_contains({{stop_words}}, word)
GROUP BY word
