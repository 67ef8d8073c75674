-- uses: dim_players
WITH sizes AS (
    SELECT (count(*) + 4) // 5 AS held_out,
           (2 * held_out * count(*) FILTER (is_churned) + count(*)) // (2 * count(*)) AS churned
    FROM dim_players HAVING count(*) > 0
)
SELECT player_id, is_churned,
       if(row_number() OVER (PARTITION BY is_churned ORDER BY md5('42:split:' || player_id))
          <= (SELECT if(is_churned, churned, held_out - churned) FROM sizes),
          'test', 'train') AS split
FROM dim_players
