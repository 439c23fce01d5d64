SELECT hour(make_timestamp(time * 1000000))::INTEGER AS hour, sum(score)::DOUBLE / count(score) AS mean
FROM {{load_pair_extract}}
WHERE score IS NOT NULL AND time IS NOT NULL
GROUP BY 1
