SELECT DISTINCT * FROM stories
