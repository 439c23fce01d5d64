SELECT id, "by", score, time, title, url, text, deleted, dead, descendants, author
FROM {{clean_stories}}
WHERE {{passes(floor(id / 1000)::BIGINT, 0.5, blocks)}} AND {{passes(id, 0.1, stories)}}
