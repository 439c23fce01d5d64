SELECT trigram, {{stats}}
FROM (
  SELECT unnest({{runs_of(_t)}}) AS trigram, score AS value
  FROM (SELECT score, {{tokens(title)}} AS _t FROM {{clean_stories}} WHERE score IS NOT NULL) x
) t
GROUP BY trigram
