-- uses: session_rows
WITH spans AS (
    SELECT player_id, event_ts AS starts, count(*) AS sessions,
           event_ts + to_microseconds(round(max(greatest(mins, 0)) * 60e6)::BIGINT) AS ends
    FROM session_rows WHERE player_id IS NOT NULL GROUP BY player_id, event_ts
), marked AS (
    SELECT *, starts - INTERVAL 30 MINUTE > max(ends) OVER (
               PARTITION BY player_id ORDER BY starts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS opens
    FROM spans
)
SELECT player_id, min(starts) AS visit_start, max(ends) AS visit_end,
       sum(sessions)::BIGINT AS sessions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_id ORDER BY starts) AS visit
      FROM marked)
GROUP BY player_id, visit
