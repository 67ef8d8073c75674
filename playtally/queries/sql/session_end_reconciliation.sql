-- uses: session_rows
WITH ends AS (
    SELECT e.platform, (epoch_us(e.event_ts) - epoch_us(s.event_ts)) / 1e6 / 60 - s.mins AS excess
    FROM player_events e
    LEFT JOIN session_rows s ON s.player_id = e.player_id AND s.event_ts <= e.event_ts
    WHERE e.event_type = 'session_end' AND e.player_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY e.event_seq ORDER BY s.event_ts DESC, s.event_seq DESC)
)
SELECT platform, count(*) AS session_ends,
       count(*) FILTER (abs(excess) <= 1) AS as_declared,
       count(*) FILTER (excess < -1) AS ended_earlier,
       count(*) FILTER (excess > 1) AS ended_later,
       count(*) FILTER (excess IS NULL) AS nothing_declared
FROM ends GROUP BY platform
