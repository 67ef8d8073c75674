-- uses: session_rows
WITH listed AS (
    SELECT name AS game,
           list_distinct([
               nullif(regexp_replace(item, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               FOR item IN string_split(coalesce(genres, ''), ',')
           ]) AS items
    FROM game_catalog QUALIFY game_id = min(game_id) OVER (PARTITION BY name)
)
SELECT genre, count(DISTINCT game) AS games, count(DISTINCT player_id) AS players,
       count(*) AS sessions, sum(mins) / 60 AS total_hrs, avg(mins) AS avg_session_mins
FROM session_rows
JOIN (SELECT game, unnest(if(items = [], ['Unknown'], items)) AS genre FROM listed) USING (game)
GROUP BY genre
