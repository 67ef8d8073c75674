SELECT *, regexp_replace(lower(name), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS normalized
FROM game_catalog
