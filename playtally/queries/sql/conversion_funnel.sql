-- uses: dim_players
WITH achievers AS (
    SELECT *, (SELECT min(event_ts) FROM player_events e
               WHERE e.player_id = p.player_id AND event_type = 'achievement'
                 AND event_ts >= first_seen) AS achieved_at
    FROM dim_players p
), buyers AS (
    SELECT *, (SELECT min(event_ts) FROM player_events e
               WHERE e.player_id = p.player_id AND event_type = 'purchase'
                 AND event_ts >= achieved_at) AS bought_at
    FROM achievers p
)
SELECT player_type, count(*) AS started, count(achieved_at) AS achieved,
       count(bought_at) AS purchased,
       median((epoch_us(bought_at) - epoch_us(first_seen)) / 3600e6) AS median_hours_to_purchase
FROM buyers GROUP BY player_type
