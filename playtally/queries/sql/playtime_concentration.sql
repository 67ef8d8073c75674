-- uses: dim_players
WITH deciles AS (
    SELECT decile, count(*) AS players,
           count(*) FILTER (player_type = 'hardcore') AS hardcore_players,
           count(*) FILTER (is_churned) AS churned_players,
           sum(total_playtime_mins) AS playtime_mins, round(sum(total_spent_usd), 2) AS spent_usd
    FROM (SELECT *, (10 * (row_number() OVER (ORDER BY total_playtime_mins DESC, player_id) - 1)
                     // count(*) OVER () + 1)::INT AS decile
          FROM dim_players)
    GROUP BY decile
)
SELECT *, playtime_mins / nullif(sum(playtime_mins) OVER (), 0) * 100 AS playtime_pct,
       sum(playtime_mins) OVER (ORDER BY decile) / nullif(sum(playtime_mins) OVER (), 0) * 100
           AS cumulative_pct
FROM deciles
