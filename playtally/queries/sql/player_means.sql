-- uses: enrolled_sessions
SELECT experiment, arm, avg(mins) FROM enrolled_sessions GROUP BY experiment, arm, player_id
