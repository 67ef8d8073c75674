-- uses: session_rows
SELECT date, count(DISTINCT player_id) AS dau, count(*) AS sessions,
       round(avg(mins), 1) AS avg_duration_mins, round(sum(mins) / 60, 1) AS total_hrs
FROM session_rows GROUP BY date
