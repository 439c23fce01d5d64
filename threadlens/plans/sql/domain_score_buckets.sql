SELECT d.domain, b.score_bucket, count(*)::BIGINT AS stories
FROM {{story_domains}} d JOIN {{story_score_buckets}} b ON b.id = d.id
GROUP BY d.domain, b.score_bucket
