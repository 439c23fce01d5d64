SELECT * FROM {{domain_scores}}
