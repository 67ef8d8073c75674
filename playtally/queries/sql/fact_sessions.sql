-- uses: session_rows, dim_players, games_by_title
SELECT row_number() OVER (ORDER BY event_ts, event_seq) AS session_key,
       player_key, game_key, event_ts, date,
       hour(event_ts)::INT AS hour,
       dayname(date) AS day_of_week,
       weekofyear(date)::INT AS week,
       month(date)::INT AS month,
       isodow(date) >= 6 AS is_weekend,
       s.platform, s.region, s.player_type, mins AS duration_mins
FROM session_rows s LEFT JOIN dim_players USING (player_id) LEFT JOIN games_by_title USING (game)
