-- uses: event_rows
SELECT row_number() OVER (ORDER BY event_ts, event_seq) AS log_position, event_seq,
       nullif(player_id, '') AS player_id, nullif(event_type, '') AS event_type,
       nullif(game, '') AS game, nullif(platform, '') AS platform, nullif(region, '') AS region,
       nullif(player_type, '') AS player_type, event_ts,
       mins AS session_duration_mins,
       amount AS amount_usd, is_churned, received_at
FROM event_rows
