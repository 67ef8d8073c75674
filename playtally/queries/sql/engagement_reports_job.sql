-- uses: daily_active_players, game_engagement, player_type_stats
-- uses: hourly_pattern, regional_stats, weekend_vs_weekday
SELECT 'daily_active_players' AS report, date::VARCHAR AS item, sessions, dau AS players,
       avg_duration_mins AS avg_mins
FROM daily_active_players
UNION ALL
SELECT 'game_engagement', game_name, total_sessions, unique_players, avg_session_mins
FROM game_engagement
UNION ALL
SELECT 'player_type_stats', player_type, total_sessions, players, avg_session_mins
FROM player_type_stats
UNION ALL
SELECT 'hourly_pattern', hour::VARCHAR, sessions, NULL, avg_duration_mins FROM hourly_pattern
UNION ALL
SELECT 'regional_stats', region, sessions, players, avg_session_mins FROM regional_stats
UNION ALL
SELECT 'weekend_vs_weekday', is_weekend::VARCHAR, sessions, unique_players, avg_duration_mins
FROM weekend_vs_weekday
