-- uses: session_rows
SELECT region, count(DISTINCT player_id) AS players, count(*) AS sessions,
       round(avg(mins), 1) AS avg_session_mins
FROM session_rows GROUP BY region
