SELECT * FROM {{run_reports}} r
