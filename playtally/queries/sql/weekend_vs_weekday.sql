-- uses: session_rows
SELECT isodow(date) >= 6 AS is_weekend, count(*) AS sessions,
       round(avg(mins), 1) AS avg_duration_mins, count(DISTINCT player_id) AS unique_players
FROM session_rows GROUP BY ALL
