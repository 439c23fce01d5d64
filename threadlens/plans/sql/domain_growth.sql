SELECT domain, year, count AS stories, mean,
       lag(year) OVER w AS previous_year,
       lag(count) OVER w AS previous_stories,
       lag(mean) OVER w AS previous_mean,
       mean - lag(mean) OVER w AS mean_change
FROM {{domain_year_scores}}
WINDOW w AS (PARTITION BY domain ORDER BY year)
