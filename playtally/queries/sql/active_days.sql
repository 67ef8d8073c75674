-- uses: session_rows
SELECT DISTINCT player_id, date, date_trunc('week', date)::DATE AS week
FROM session_rows
WHERE player_id IS NOT NULL
