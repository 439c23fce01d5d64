SELECT isodow(make_timestamp(time * 1000000))::INTEGER AS weekday,
       hour(make_timestamp(time * 1000000))::INTEGER AS hour, {{stats}}
FROM (SELECT time, score AS value FROM {{clean_stories}} WHERE time IS NOT NULL AND score IS NOT NULL) o
GROUP BY 1, 2
