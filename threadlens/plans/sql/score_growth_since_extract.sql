SELECT e.file, e.line_no, e.id, e.score AS extract_score, s.score AS current_score,
       s.score - e.score AS growth
FROM {{load_story_extract}} e
JOIN (SELECT DISTINCT id, score FROM stories) s ON s.id = e.id
