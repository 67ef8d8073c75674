-- uses: dim_games
SELECT game_name AS game, * FROM dim_games
QUALIFY game_key = min(game_key) OVER (PARTITION BY game_name)
