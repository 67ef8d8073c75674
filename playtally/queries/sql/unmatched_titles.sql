-- uses: unknown_title_events, normalized_catalog, normalized_store, session_rows
SELECT game,
       CASE WHEN game IS NULL THEN 'no_title'
            WHEN normalized IN (SELECT normalized FROM normalized_catalog) THEN 'spelling'
            WHEN normalized IN (SELECT normalized FROM normalized_store) THEN 'store_only'
            ELSE 'unknown' END AS reason,
       count(*) AS sessions, count(DISTINCT player_id) AS players,
       count(*) / (SELECT count(*) FROM session_rows) * 100 AS sessions_pct
FROM unknown_title_events WHERE event_type = 'session_start'
GROUP BY game, normalized
