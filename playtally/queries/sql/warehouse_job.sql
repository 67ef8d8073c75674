-- uses: fact_sessions, dim_games, dim_players, dim_date
SELECT count(*) AS sessions,
       round(sum(duration_mins) / 60, 1) AS total_hrs,
       count(DISTINCT player_key) AS players,
       count(DISTINCT game_key) AS games,
       (SELECT count(*) FROM dim_games) AS dim_games_rows,
       (SELECT count(*) FROM dim_players) AS dim_players_rows,
       (SELECT count(*) FROM dim_date) AS dim_date_rows
FROM fact_sessions
