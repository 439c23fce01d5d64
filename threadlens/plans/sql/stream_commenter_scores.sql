SELECT * FROM {{commenter_scores}}
