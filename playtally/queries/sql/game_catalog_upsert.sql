-- uses: ingest_game_catalog
WITH updates AS (
    SELECT u.* EXCLUDE (response_id), fetched_at
    FROM ingest_game_catalog u JOIN catalog_responses USING (response_id)
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *, if(game_id IN (SELECT game_id FROM game_catalog), 'updated', 'inserted') AS outcome
FROM updates
UNION ALL
SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating,
                  if(isnan(metacritic), NULL, metacritic) AS metacritic,
                  if(isnan(playtime_avg_hrs), NULL, playtime_avg_hrs) AS playtime_avg_hrs),
       NULL, 'kept'
FROM game_catalog ANTI JOIN updates USING (game_id)
