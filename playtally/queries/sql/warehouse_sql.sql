-- uses: session_rows, dim_players, games_by_title
SELECT year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
       primary_genre, p.is_churned, count(*) AS sessions, count(DISTINCT player_id) AS players,
       count(DISTINCT game) AS games, sum(mins) / 60 AS total_hrs
FROM session_rows JOIN dim_players p USING (player_id) JOIN games_by_title USING (game)
GROUP BY ALL
