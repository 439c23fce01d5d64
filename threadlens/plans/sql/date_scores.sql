SELECT make_timestamp(time * 1000000)::DATE AS date, {{stats}}
FROM (SELECT time, score AS value FROM {{clean_stories}} WHERE time IS NOT NULL AND score IS NOT NULL) o
GROUP BY 1
