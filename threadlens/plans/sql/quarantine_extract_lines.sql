SELECT 'story_lines' AS source, file, line_no, line FROM story_lines WHERE NOT coalesce({{json_valid(story)}}, false)
UNION ALL
SELECT 'pair_lines' AS source, file, line_no, line FROM pair_lines WHERE NOT coalesce({{json_valid(pair)}}, false)
