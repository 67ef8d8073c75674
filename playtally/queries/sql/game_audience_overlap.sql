-- uses: session_rows
WITH members AS (
    SELECT game, player_id, count(*) OVER (PARTITION BY game) AS audience
    FROM session_rows
    WHERE player_id IS NOT NULL AND game IN (SELECT name FROM game_catalog)
    GROUP BY game, player_id
), pairs AS (
    SELECT a.game, b.game AS other_game, count(*) AS shared_players,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM members a JOIN members b ON a.player_id = b.player_id AND a.game <> b.game
    GROUP BY a.game, b.game, a.audience, b.audience
)
SELECT game,
       row_number() OVER (PARTITION BY game ORDER BY jaccard DESC, other_game)::INT AS overlap_rank,
       other_game, shared_players, jaccard
FROM pairs QUALIFY overlap_rank <= 10
