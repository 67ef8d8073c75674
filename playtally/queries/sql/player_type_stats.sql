-- uses: session_rows
SELECT player_type, count(DISTINCT player_id) AS players,
       round(avg(mins), 1) AS avg_session_mins, count(*) AS total_sessions,
       round(total_sessions / nullif(players, 0), 1) AS sessions_per_player,
       round_even(players / nullif(sum(players) OVER (), 0) * 100, 0)::INT AS share_pct
FROM session_rows GROUP BY player_type
