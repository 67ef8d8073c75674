-- uses: session_rows
WITH states AS (
    SELECT player_id, event_ts,
           last_value(player_type IGNORE NULLS) OVER so_far AS player_type,
           last_value(region IGNORE NULLS) OVER so_far AS region,
           count(*) OVER instant AS sessions
    FROM (SELECT DISTINCT * FROM session_rows WHERE player_id IS NOT NULL)
    WINDOW so_far AS (PARTITION BY player_id ORDER BY event_ts, event_seq),
           instant AS (PARTITION BY player_id, event_ts)
    QUALIFY event_seq = max(event_seq) OVER instant
), changes AS (
    SELECT *, lag([player_type, region]) OVER (PARTITION BY player_id ORDER BY event_ts)
                  IS DISTINCT FROM [player_type, region] AS opens
    FROM states
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY player_id ORDER BY event_ts)::INT AS version
    FROM changes
)
SELECT player_id, version, player_type, region,
       min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY player_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current,
       sum(sessions)::BIGINT AS sessions
FROM numbered GROUP BY player_id, version, player_type, region
