SELECT make_timestamp(time * 1000000)::DATE AS date, count(DISTINCT id)::BIGINT AS comments,
       count(DISTINCT author)::BIGINT AS commenters
FROM {{clean_comments}}
WHERE time IS NOT NULL
GROUP BY 1
