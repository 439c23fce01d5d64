SELECT tokens, {{stats}}
FROM (SELECT len({{tokens(title)}})::INTEGER AS tokens, score AS value
      FROM {{clean_stories}} WHERE score IS NOT NULL) o
GROUP BY tokens
