-- uses: session_rows
SELECT hour(event_ts)::INT AS hour, count(*) AS sessions, round(avg(mins), 1) AS avg_duration_mins,
       lower(strftime(event_ts, '%-I%p')) AS hour_label,
       hour(event_ts) NOT BETWEEN 3 AND 18 AS is_peak
FROM session_rows GROUP BY ALL
