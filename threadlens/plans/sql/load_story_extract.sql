SELECT file, line_no, {{json_values(story)}}
FROM story_lines
WHERE {{json_valid(story)}}
