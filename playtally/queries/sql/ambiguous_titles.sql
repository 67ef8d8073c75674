-- uses: dim_games, session_rows
SELECT game_name, count(*) AS matching_rows, min(game_key) AS game_key,
       (SELECT count(*) FROM session_rows WHERE game = game_name) AS sessions,
       (SELECT count(DISTINCT player_id) FROM session_rows WHERE game = game_name) AS players
FROM dim_games WHERE game_name IS NOT NULL
GROUP BY game_name HAVING count(*) > 1
