-- uses: event_rows
SELECT * FROM event_rows WHERE event_type = 'session_start'
