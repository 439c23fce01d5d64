SELECT id,
       year(make_timestamp(time * 1000000))::INTEGER AS year,
       month(make_timestamp(time * 1000000))::INTEGER AS month,
       day(make_timestamp(time * 1000000))::INTEGER AS day,
       hour(make_timestamp(time * 1000000))::INTEGER AS hour
FROM {{clean_stories}}
WHERE time IS NOT NULL
