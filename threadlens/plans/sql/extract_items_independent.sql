SELECT 'story' AS type, id, "by", score, time, time_ts, title, url, text,
       NULL::BIGINT AS parent, deleted, dead, descendants, author
FROM {{clean_stories}}
WHERE {{passes(id, 0.1, items-stories)}}
UNION ALL
SELECT 'comment' AS type, id, "by", ranking AS score, time, NULL::TIMESTAMPTZ AS time_ts,
       NULL::VARCHAR AS title, NULL::VARCHAR AS url, text, parent, deleted, dead,
       NULL::BIGINT AS descendants, author
FROM {{clean_comments}}
WHERE {{passes(floor(id / 1000)::BIGINT, 0.05, items-blocks)}} AND {{passes(id, 0.1, items-comments)}}
  AND parent IN (SELECT id FROM {{clean_stories}} WHERE {{passes(id, 0.1, items-parents)}})
