SELECT depth, {{stats}}
FROM (
  SELECT r.depth, c.time - p.time AS value
  FROM (SELECT DISTINCT id, parent, time FROM comments) c
  JOIN {{comment_root_story}} r ON r.id = c.id
  JOIN (SELECT DISTINCT id, time FROM stories UNION ALL SELECT DISTINCT id, time FROM comments) p
    ON p.id = c.parent
  WHERE r.depth IS NOT NULL AND c.time IS NOT NULL AND p.time IS NOT NULL
) o
GROUP BY depth
