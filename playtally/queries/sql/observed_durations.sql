-- uses: enrolled_sessions
SELECT experiment, arm, mins FROM enrolled_sessions
