SELECT s.id, s."by", s.score, s.time, s.time_ts, s.title, s.url, s.text, s.deleted, s.dead,
       s.descendants, s.author,
       c.id AS id_1, c."by" AS by_1, c.ranking, c.time AS time_1, c.time_ts AS time_ts_1,
       c.text AS text_1, c.parent, c.deleted AS deleted_1, c.dead AS dead_1, c.author AS author_1
FROM {{clean_stories}} s
JOIN {{clean_comments}} c ON c.parent = s.id
