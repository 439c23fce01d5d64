SELECT year, month, rank, domain, stories
FROM (
  SELECT year, month, domain, stories,
         row_number() OVER (PARTITION BY year, month ORDER BY stories DESC, domain ASC)::INTEGER AS rank
  FROM (
    SELECT year(make_timestamp(s.time * 1000000))::INTEGER AS year,
           month(make_timestamp(s.time * 1000000))::INTEGER AS month,
           d.domain, count(*)::BIGINT AS stories
    FROM {{story_domains}} d JOIN {{clean_stories}} s ON s.id = d.id
    WHERE s.time IS NOT NULL
    GROUP BY 1, 2, 3
  ) c
) r
WHERE rank <= 10
