SELECT score_bucket, {{stats}}
FROM (
  SELECT CASE WHEN score IS NULL THEN NULL WHEN score >= 5000 THEN 'over_5000' WHEN score >= 2500 THEN '2500_5000'
              WHEN score >= 1000 THEN '1000_2500' WHEN score >= 500 THEN '500_1000' WHEN score >= 250 THEN '250_500'
              WHEN score >= 100 THEN '100_250' WHEN score >= 50 THEN '50_100' WHEN score >= 25 THEN '25_50'
              WHEN score >= 10 THEN '10_25' ELSE 'under_10' END AS score_bucket,
         min(time_1) - time AS value
  FROM {{story_comment_pairs}}
  WHERE time IS NOT NULL AND time_1 IS NOT NULL
  GROUP BY id, score, time
) o
GROUP BY score_bucket
