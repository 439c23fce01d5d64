WITH RECURSIVE
rooted AS (SELECT * FROM {{comment_root_story}} r WHERE root_id IS NOT NULL),
c AS (SELECT DISTINCT id, parent, ranking, author, text FROM comments),
node AS (
  SELECT c.*, r.root_id, r.depth,
         row_number() OVER (PARTITION BY c.parent ORDER BY c.ranking NULLS LAST, c.id) AS place
  FROM c JOIN rooted r USING (id)
),
walk AS (
  SELECT id, [place] AS way FROM node WHERE depth = 1
  UNION ALL
  SELECT n.id, list_append(w.way, n.place) FROM walk w JOIN node n ON n.parent = w.id AND n.depth > 1
)
SELECT n.id, n.root_id, row_number() OVER (PARTITION BY n.root_id ORDER BY w.way) AS position,
       n.depth, n.author, n.text
FROM node n JOIN walk w USING (id)
