SELECT year, rank, word, count, mean
FROM (
  SELECT year, word, count, mean,
         row_number() OVER (PARTITION BY year ORDER BY count DESC, word ASC)::INTEGER AS rank
  FROM {{word_year_scores}}
) r
WHERE rank <= 20
