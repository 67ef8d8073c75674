-- uses: session_rows
SELECT date,
       count(*) FILTER (received_at < date + 1) AS first_sessions,
       count(DISTINCT player_id) FILTER (received_at < date + 1) AS first_dau,
       count(*) AS sessions,
       count(DISTINCT player_id) AS dau,
       max(received_at) >= date + 1 AS restated,
       max(received_at) AS settled_at
FROM session_rows GROUP BY date
