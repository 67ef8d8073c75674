-- uses: event_rows, session_rows
SELECT p.event_seq, p.player_id, p.event_ts, p.amount AS amount_usd,
       s.event_seq AS session_seq, s.game AS session_game,
       (epoch_us(p.event_ts) - epoch_us(s.event_ts)) / 1e6 / 60 AS mins_since_start,
       coalesce(mins_since_start < s.mins, false) AS in_session
FROM event_rows p
LEFT JOIN session_rows s ON s.player_id = p.player_id AND s.event_ts <= p.event_ts
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_seq ORDER BY s.event_ts DESC, s.event_seq DESC) = 1
