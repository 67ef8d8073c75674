-- uses: session_rows
SELECT game, list(mins ORDER BY mins) FROM session_rows WHERE mins IS NOT NULL GROUP BY game
