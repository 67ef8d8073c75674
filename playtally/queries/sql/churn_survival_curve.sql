-- uses: dim_players
WITH tenures AS (
    SELECT player_type, is_churned,
           greatest(0, epoch_us(coalesce(
               (SELECT min(event_ts) FROM player_events e
                WHERE e.player_id = p.player_id AND event_type = 'quit_game'),
               (SELECT max(event_ts) FROM player_events))) - epoch_us(first_seen))
               // 86400000000 AS tenure_days
    FROM dim_players p
), days AS (
    SELECT player_type, tenure_days,
           sum(count(*)) OVER (PARTITION BY player_type ORDER BY tenure_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (is_churned) AS quits, count(*) FILTER (NOT is_churned) AS censored
    FROM tenures GROUP BY player_type, tenure_days
)
SELECT *,
       product(1 - quits / at_risk) OVER (PARTITION BY player_type ORDER BY tenure_days) AS survival
FROM days
