-- uses: session_rows
SELECT grouping(region, platform, player_type)::INT AS rolled_up, region, platform, player_type,
       count(DISTINCT player_id) AS players, count(*) AS sessions,
       avg(mins) AS avg_session_mins, sum(mins) / 60 AS total_hrs
FROM session_rows
GROUP BY CUBE (region, platform, player_type) HAVING count(*) > 0
