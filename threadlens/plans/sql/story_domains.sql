SELECT id, regexp_extract(url, '^(?:https?://)?(?:www\.)?([^:/\n?]+)', 1) AS domain
FROM {{clean_stories}}
WHERE starts_with(url, 'http')
