-- uses: event_rows, normalized_catalog
WITH once AS (
    SELECT DISTINCT * FROM event_rows
), folded AS (
    SELECT *,
           list_transform([event_type, game, platform, player_type, region], lambda text: nullif(
               regexp_replace(lower(text), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''
           )) AS folds,
           count(*) OVER (PARTITION BY platform) AS platform_uses,
           count(*) OVER (PARTITION BY region) AS region_uses
    FROM once
), spellings AS (
    SELECT spelling, arg_min(name, game_id) AS title
    FROM (SELECT *, unnest([normalized, split_part(normalized, ':', 1)]) AS spelling
          FROM normalized_catalog WHERE name IS NOT NULL)
    GROUP BY spelling
), cleaned AS (
    SELECT *, [
        folds[1],
        CASE WHEN folds[2] IS NULL THEN NULL
             WHEN game IN (SELECT name FROM normalized_catalog) THEN game
             ELSE coalesce(title, game) END,
        if(folds[3] IS NULL, NULL,
           first(platform) OVER (PARTITION BY folds[3] ORDER BY platform_uses DESC, platform)),
        folds[4],
        if(folds[5] IS NULL, NULL,
           first(region) OVER (PARTITION BY folds[5] ORDER BY region_uses DESC, region))
    ] AS clean
    FROM folded LEFT JOIN spellings ON spelling = folds[2]
)
SELECT event_seq, player_id, clean[1] AS event_type, clean[2] AS game, clean[3] AS platform,
       clean[5] AS region, clean[4] AS player_type, event_ts, mins AS session_duration_mins,
       amount AS amount_usd, is_churned, received_at,
       list_filter(['event_type', 'game', 'platform', 'player_type', 'region'], lambda name, i:
           clean[i] IS DISTINCT FROM [c.event_type, c.game, c.platform, c.player_type, c.region][i]
       ) AS repaired,
       coalesce(clean[1] NOT IN ('session_start', 'session_end', 'purchase', 'achievement',
                                 'quit_game'), true) AS quarantined
FROM cleaned c
