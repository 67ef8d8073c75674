-- uses: session_rows, games_by_title
SELECT DISTINCT event_seq, player_id, game_key, event_ts, date, platform, region, player_type,
       mins AS duration_mins
FROM session_rows LEFT JOIN games_by_title USING (game)
