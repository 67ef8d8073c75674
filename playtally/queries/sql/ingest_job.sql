-- uses: ingest_game_catalog, ingest_store_stats
SELECT 'game_catalog' AS dataset, count(DISTINCT r.slug) AS row_count, 11 AS column_count
FROM ingest_game_catalog JOIN catalog_responses r USING (response_id)
UNION ALL SELECT 'store_stats', count(DISTINCT app_id), 12 FROM ingest_store_stats
UNION ALL SELECT 'player_events', count(*), 12 FROM player_events
