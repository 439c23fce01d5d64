SELECT posting::INTEGER AS posting, {{stats}}
FROM (
  SELECT score AS value, row_number() OVER (PARTITION BY link ORDER BY time, id) AS posting,
         count(*) OVER (PARTITION BY link) AS postings
  FROM (
    SELECT id, time, score,
           regexp_replace(regexp_replace(url, '^https?://', ''), '^www\.', '') AS link
    FROM {{clean_stories}} s
    WHERE time IS NOT NULL AND starts_with(url, 'http')
  ) l
) numbered
WHERE postings > 1
GROUP BY posting
HAVING count(value) > 0
