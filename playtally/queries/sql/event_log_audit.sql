-- uses: event_rows
WITH numbered AS (
    SELECT *,
           event_type = 'session_start' AS is_session,
           row_number() OVER (PARTITION BY event_seq) AS delivery,
           min(event_ts) FILTER (event_type = 'quit_game') OVER (PARTITION BY player_id) AS quit_at,
           count(*) FILTER (event_type = 'session_start') OVER (PARTITION BY player_id) AS sessions
    FROM event_rows
), counted AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (delivery > 1) AS repeated_row,
           count(*) FILTER (player_id IS NULL) AS null_player,
           count(*) FILTER (coalesce(event_type, '') NOT IN
               ('session_start', 'session_end', 'purchase', 'achievement', 'quit_game'))
               AS unknown_type,
           count(*) FILTER (is_session AND mins IS NULL)
               AS missing_duration,
           count(*) FILTER (is_session AND session_duration_mins <= 0) AS nonpositive_duration,
           count(*) FILTER (event_type = 'purchase' AND amount IS NULL)
               AS missing_amount,
           count(*) FILTER (epoch_us(received_at) - epoch_us(event_ts) > 86400e6) AS late_arrival,
           count(*) FILTER (received_at < event_ts) AS clock_ahead,
           count(player_id) FILTER (is_session AND event_ts > quit_at) AS session_after_quit,
           count(player_id) FILTER (sessions = 0) AS player_without_session
    FROM numbered
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
