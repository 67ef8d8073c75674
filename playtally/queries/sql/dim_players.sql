-- uses: session_rows
WITH played AS (
    SELECT *,
           count(*) OVER (PARTITION BY player_id, game) AS game_uses,
           count(*) OVER (PARTITION BY player_id, platform) AS platform_uses
    FROM session_rows WHERE player_id IS NOT NULL
), other AS (
    SELECT player_id,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           sum(if(isnan(amount_usd), NULL, amount_usd)) FILTER (event_type = 'purchase') AS spent,
           count(*) FILTER (event_type = 'quit_game') AS quits
    FROM player_events GROUP BY player_id
)
SELECT row_number() OVER (ORDER BY player_id) AS player_key,
       player_id,
       count(*) AS total_sessions,
       coalesce(sum(mins), 0) AS total_playtime_mins,
       round_even(avg(mins) * 10, 0) / 10 AS avg_session_mins,
       min(event_ts) AS first_seen,
       max(event_ts) AS last_seen,
       any_value(game ORDER BY game_uses DESC, event_ts, event_seq) AS favorite_game,
       any_value(platform ORDER BY platform_uses DESC, event_ts, event_seq) AS favorite_platform,
       any_value(region ORDER BY event_ts, event_seq) AS region,
       any_value(player_type ORDER BY event_ts, event_seq) AS player_type,
       purchases AS total_purchases,
       round_even(coalesce(spent, 0) * 100, 0) / 100 AS total_spent_usd,
       quits > 0 AS is_churned,
       round_even(total_playtime_mins / 60 * 10, 0) / 10 AS total_playtime_hrs,
       (epoch_us(last_seen) - epoch_us(first_seen)) // 86400000000 + 1 AS days_active
FROM played JOIN other USING (player_id)
GROUP BY player_id, purchases, spent, quits
