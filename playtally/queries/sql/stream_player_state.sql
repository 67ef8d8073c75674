-- uses: event_rows
SELECT player_id,
       count(*) FILTER (played) AS total_sessions,
       coalesce(sum(mins) FILTER (played), 0) AS total_playtime_mins,
       min(event_ts) FILTER (played) AS first_seen,
       max(event_ts) FILTER (played) AS last_seen,
       any_value(game ORDER BY event_ts DESC, event_seq DESC) FILTER (played) AS last_game,
       count(*) FILTER (bought) AS total_purchases,
       round(coalesce(sum(amount) FILTER (bought), 0), 2) AS total_spent_usd,
       bool_or(quit) AS is_churned,
       coalesce(last_seen > max(event_ts) FILTER (quit), false) AS came_back
FROM (SELECT *, event_type = 'session_start' AS played, event_type = 'purchase' AS bought,
             event_type = 'quit_game' AS quit
      FROM event_rows)
WHERE player_id IS NOT NULL AND (played OR bought OR quit)
GROUP BY player_id
