-- uses: dim_players
SELECT * EXCLUDE (player_key) FROM dim_players
