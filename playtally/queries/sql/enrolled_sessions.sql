-- uses: enrolments, session_rows
SELECT experiment, arm, e.player_id, date, mins
FROM enrolments e
LEFT JOIN session_rows s
       ON s.player_id = e.player_id AND event_ts >= assigned_at AND mins IS NOT NULL
