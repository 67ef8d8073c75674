-- uses: session_rows
WITH spans AS (
    SELECT region, date, event_ts, epoch_us(event_ts) AS starts,
           epoch_us(event_ts) + mins * 60e6 AS ends
    FROM session_rows WHERE mins > 0
), levels AS (
    SELECT i.region, i.date, i.event_ts, i.started, count(*) AS open
    FROM (SELECT region, date, event_ts, starts, count(*) AS started FROM spans GROUP BY ALL) i
    JOIN spans s ON s.region IS NOT DISTINCT FROM i.region
                AND s.starts <= i.starts AND i.starts < s.ends
    GROUP BY ALL
)
SELECT region, date, sum(started)::BIGINT AS sessions_started, max(open) AS peak_sessions,
       first(event_ts ORDER BY open DESC, event_ts) AS peak_at
FROM levels GROUP BY region, date
