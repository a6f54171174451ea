SELECT * EXCLUDE (scope) FROM lap_summaries WHERE scope = 'all'
