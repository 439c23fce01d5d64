SELECT trigram, {{stats}}
FROM (
  SELECT unnest({{runs_of(_t)}}) AS trigram, score AS value
  FROM (SELECT score, {{tokens(title)}} AS _t FROM {{clean_stories}}
        WHERE score IS NOT NULL AND title IS NOT NULL) a
  UNION ALL
  SELECT unnest({{runs_of(_t)}}), score
  FROM (SELECT score, {{tokens(text)}} AS _t FROM {{clean_stories}}
        WHERE score IS NOT NULL AND text <> '') b
  UNION ALL
  SELECT unnest({{runs_of(_t)}}), score
  FROM (SELECT score, {{tokens(text_1)}} AS _t FROM {{story_comment_pairs}}
        WHERE score IS NOT NULL AND text_1 <> '') c
) t
GROUP BY trigram
