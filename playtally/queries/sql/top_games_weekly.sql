-- uses: session_rows
WITH ranked AS (
    SELECT region, week_start,
           row_number() OVER (PARTITION BY region, week_start ORDER BY players DESC, game)::INT
               AS game_rank,
           game, players, sessions
    FROM (SELECT region, date_trunc('week', date)::DATE AS week_start, game,
                 count(DISTINCT player_id) AS players, count(*) AS sessions
          FROM session_rows WHERE game IS NOT NULL GROUP BY ALL)
)
SELECT r.*, p.game_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
       ON p.region IS NOT DISTINCT FROM r.region AND p.game = r.game
      AND p.week_start = r.week_start - 7
WHERE r.game_rank <= 10
