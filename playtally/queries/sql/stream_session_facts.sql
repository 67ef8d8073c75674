-- uses: session_rows, games_by_title
SELECT DISTINCT event_seq, player_id, game_key, primary_genre, event_ts, date,
       hour(event_ts)::INT AS hour, isodow(date) >= 6 AS is_weekend, mins AS duration_mins
FROM session_rows LEFT JOIN games_by_title USING (game)
