SELECT * EXCLUDE (time_ts, time_ts_1)
FROM {{story_comment_pairs}}
WHERE {{passes(floor(id_1 / 1000)::BIGINT, 0.5, comment-blocks)}} AND {{passes(id_1, 0.1, pairs)}}
