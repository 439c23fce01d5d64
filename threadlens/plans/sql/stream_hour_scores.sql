SELECT * FROM {{hour_scores}}
