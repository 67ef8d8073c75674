-- uses: session_rows, games_by_title
SELECT game_name, primary_genre, catalog_rating,
       count(DISTINCT player_id) AS unique_players, count(*) AS total_sessions,
       round(avg(mins), 1) AS avg_session_mins, round(sum(mins) / 60, 1) AS total_hrs_played
FROM session_rows JOIN games_by_title USING (game)
GROUP BY ALL
