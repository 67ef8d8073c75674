-- uses: active_days
WITH states AS (
    SELECT week_start, player_id, bool_or(week = week_start) AS now,
           bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS earlier
    FROM (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
          FROM active_days)
    JOIN active_days ON week <= week_start
    GROUP BY ALL
)
SELECT week_start,
       count(*) FILTER (now) AS active_players,
       count(*) FILTER (now AND NOT earlier) AS new_players,
       count(*) FILTER (now AND last_week) AS retained_players,
       count(*) FILTER (now AND earlier AND NOT last_week) AS returned_players,
       count(*) FILTER (last_week AND NOT now) AS lapsed_players
FROM states GROUP BY week_start
