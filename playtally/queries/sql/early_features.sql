-- uses: dim_players
WITH periods AS (
    SELECT player_id, first_seen, first_seen + INTERVAL 336 HOUR AS ends,
           is_churned::INT AS label
    FROM dim_players
)
SELECT player_id,
       count(*) FILTER (event_type = 'session_start') AS early_sessions,
       coalesce(sum(session_duration_mins) FILTER (
           event_type = 'session_start' AND NOT isnan(session_duration_mins)), 0) AS early_mins,
       count(DISTINCT event_ts::DATE) FILTER (event_type = 'session_start') AS early_days,
       count(*) FILTER (event_type = 'purchase') AS early_purchases,
       coalesce(sum(amount_usd) FILTER (
           event_type = 'purchase' AND NOT isnan(amount_usd)), 0) AS early_spent_usd,
       label
FROM periods p JOIN player_events USING (player_id)
WHERE event_ts >= first_seen AND event_ts < ends
  AND ends <= (SELECT max(event_ts) FROM player_events)
  AND NOT EXISTS (SELECT 1 FROM player_events q
                  WHERE q.player_id = p.player_id AND q.event_type = 'quit_game'
                    AND q.event_ts < ends)
GROUP BY player_id, label
