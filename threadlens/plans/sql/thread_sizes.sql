SELECT s.id, count(r.id)::BIGINT AS thread_comments, max(r.depth)::INTEGER AS max_depth, s.descendants
FROM (SELECT DISTINCT id, descendants FROM stories) s
LEFT JOIN {{comment_root_story}} r ON r.root_id = s.id
GROUP BY s.id, s.descendants
