-- uses: rolling_dau, hourly_pattern, game_engagement, player_type_stats
WITH games AS (
    SELECT *, row_number() OVER (ORDER BY unique_players DESC, game_name) AS place
    FROM game_engagement
), points(series, place, label, point) AS (
    SELECT 'dau', epoch(date), date_label, dau::DOUBLE FROM rolling_dau
    UNION ALL SELECT 'dau_7d', epoch(date), date_label, dau_7d FROM rolling_dau
    UNION ALL SELECT 'hourly_sessions', hour, hour_label, sessions FROM hourly_pattern
    UNION ALL SELECT 'game_players', place, game_name, unique_players FROM games
    UNION ALL SELECT 'game_avg_mins', place, game_name, avg_session_mins FROM games
    UNION ALL
    SELECT 'type_players', row_number() OVER (ORDER BY avg_session_mins DESC, player_type),
           upper(player_type[1]) || lower(player_type[2:]), players
    FROM player_type_stats
)
SELECT series,
       coalesce(list(label ORDER BY place) FILTER (place IS NOT NULL), []) AS labels,
       coalesce(list(point ORDER BY place) FILTER (place IS NOT NULL), []) AS points
FROM unnest(['dau', 'dau_7d', 'hourly_sessions', 'game_players', 'game_avg_mins', 'type_players'])
     AS charts(series)
LEFT JOIN points USING (series)
GROUP BY series
