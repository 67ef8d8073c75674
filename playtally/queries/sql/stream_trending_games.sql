-- uses: session_rows
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, game)::INT AS game_rank,
       game, count(*) AS sessions
FROM (SELECT game, date + to_hours(hour(event_ts) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
      FROM session_rows WHERE game IS NOT NULL)
GROUP BY window_start, game QUALIFY game_rank <= 10
