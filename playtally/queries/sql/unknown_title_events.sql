SELECT *, regexp_replace(lower(game), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS normalized
FROM player_events e
WHERE NOT EXISTS (SELECT 1 FROM game_catalog c WHERE c.name = e.game)
