WITH RECURSIVE
c AS (SELECT DISTINCT id, parent FROM comments),
s AS (SELECT DISTINCT id FROM stories),
walk(start, cur, depth, path) AS (
  SELECT id, parent, 1, [id] FROM c
  UNION ALL
  SELECT w.start, c.parent, w.depth + 1, list_append(w.path, c.id)
  FROM walk w JOIN c ON c.id = w.cur
  WHERE w.cur NOT IN (SELECT id FROM s) AND NOT list_contains(w.path, c.id)
),
rooted AS (
  SELECT start, cur AS root_id, depth FROM walk WHERE cur IN (SELECT id FROM s)
)
SELECT c.id, r.root_id, r.depth::INTEGER AS depth
FROM (SELECT DISTINCT id FROM c) c LEFT JOIN rooted r ON r.start = c.id
