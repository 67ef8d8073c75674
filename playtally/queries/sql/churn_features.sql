-- uses: dim_players
SELECT player_id, total_sessions::DOUBLE AS total_sessions,
       coalesce(avg_session_mins, 0) AS avg_session_mins, total_playtime_hrs,
       total_purchases::DOUBLE AS total_purchases, total_spent_usd,
       days_active::DOUBLE AS days_active,
       (CASE player_type WHEN 'regular' THEN 1 WHEN 'hardcore' THEN 2 ELSE 0 END)::DOUBLE
           AS player_type_enc,
       is_churned::INT AS label
FROM dim_players
