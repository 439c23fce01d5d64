SELECT * EXCLUDE (time_ts, time_ts_1) FROM {{story_comment_pairs}}
