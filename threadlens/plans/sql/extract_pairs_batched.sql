SELECT * EXCLUDE (rn), ((rn - 1) // 5000 + 1)::INTEGER AS batch
FROM (
  SELECT * EXCLUDE (time_ts, time_ts_1), row_number() OVER (ORDER BY id_1) AS rn
  FROM {{story_comment_pairs}}
  WHERE {{passes(floor(id_1 / 1000)::BIGINT, 0.2, comment-blocks)}} AND {{passes(id_1, 0.1, pairs)}}
) p
