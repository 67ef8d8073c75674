SELECT *,
       event_ts::DATE AS date,
       if(isnan(session_duration_mins), NULL, session_duration_mins) AS mins,
       if(isnan(amount_usd), NULL, amount_usd) AS amount
FROM player_events
