WITH item AS (
  SELECT id, time FROM stories UNION SELECT id, time FROM comments
),
finding AS (
  SELECT 'stories' AS source, 'all' AS finding, id, true AS holds FROM stories
  UNION ALL SELECT 'stories', 'repeated', id, count(*) > 1 FROM stories GROUP BY id
  UNION ALL SELECT 'stories', 'dead', id, dead IS true FROM stories
  UNION ALL SELECT 'stories', 'clean', id, id IN (SELECT id FROM {{clean_stories}} s) FROM stories
  UNION ALL SELECT 'stories', 'untitled', id, title IS NULL OR title = 'None' FROM stories
  UNION ALL SELECT 'stories', 'contentless', id,
    (url IS NULL OR url = 'NONE') AND (text IS NULL OR text = 'None') FROM stories
  UNION ALL SELECT 'comments', 'all', id, true FROM comments
  UNION ALL SELECT 'comments', 'repeated', id, count(*) > 1 FROM comments GROUP BY id
  UNION ALL SELECT 'comments', 'dead', id, dead IS true FROM comments
  UNION ALL SELECT 'comments', 'clean', id, id IN (SELECT id FROM {{clean_comments}} c) FROM comments
  UNION ALL SELECT 'comments', 'textless', id, text IS NULL OR text = 'None' FROM comments
  UNION ALL SELECT 'comments', 'parentless', id, parent IS NULL FROM comments
  UNION ALL SELECT 'comments', 'orphan', id,
    parent IS NOT NULL AND parent NOT IN (SELECT id FROM item) FROM comments
  UNION ALL SELECT 'comments', 'early', c.id, coalesce(c.time < i.time, false)
    FROM comments c JOIN item i ON i.id = c.parent
)
SELECT source, finding, count(DISTINCT CASE WHEN holds THEN id END) AS items
FROM finding GROUP BY source, finding
