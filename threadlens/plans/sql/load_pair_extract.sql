SELECT file, line_no,
       CASE WHEN regexp_matches(file, 'batch_[0-9]+\.txt$')
            THEN regexp_extract(file, 'batch_([0-9]+)\.txt$', 1)::INTEGER END AS batch,
       {{json_values(pair)}}
FROM pair_lines
WHERE {{json_valid(pair)}}
