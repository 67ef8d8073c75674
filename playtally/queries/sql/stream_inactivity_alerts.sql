-- uses: session_rows
SELECT *, EXISTS (SELECT 1 FROM player_events e
                  WHERE e.player_id = s.player_id AND event_type = 'quit_game'
                    AND event_ts <= alert_at) AS had_quit
FROM (SELECT player_id, event_ts AS silent_since, event_ts + INTERVAL 336 HOUR AS alert_at,
             lead(event_ts) OVER (PARTITION BY player_id ORDER BY event_ts) AS returned_at
      FROM session_rows WHERE player_id IS NOT NULL) s
WHERE coalesce(returned_at, (SELECT max(event_ts) FROM player_events)) > alert_at
