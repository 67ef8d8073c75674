-- uses: session_rows, dim_players
SELECT (SELECT count(*) FROM player_events) AS total_events,
       (SELECT count(DISTINCT player_id) FROM player_events) AS total_players,
       count(DISTINCT player_id) AS active_players,
       count(*) AS total_sessions,
       count(*) / (max(date) - min(date) + 1) AS sessions_per_day,
       avg(mins) AS avg_session_mins,
       (SELECT avg(is_churned::INT) * 100 FROM dim_players) AS churn_rate_pct,
       avg(mins) FILTER (player_type = 'hardcore') AS hardcore_avg_mins,
       coalesce(sum(mins) FILTER (player_type = 'hardcore'), 0) / nullif(sum(mins), 0) * 100
           AS hardcore_playtime_pct
FROM session_rows
