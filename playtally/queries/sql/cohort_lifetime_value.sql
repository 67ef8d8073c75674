-- uses: dim_players
WITH history AS (
    SELECT player_id, date_trunc('week', first_seen)::DATE AS cohort_week,
           greatest(date_trunc('week', event_ts)::DATE, cohort_week) AS week,
           if(event_type = 'purchase' AND NOT isnan(amount_usd), amount_usd, 0) AS spent
    FROM dim_players JOIN player_events USING (player_id)
    WHERE event_type IN ('session_start', 'purchase', 'quit_game')
), offsets AS (
    SELECT cohort_week,
           unnest(range(((SELECT max(week) FROM history) - cohort_week) // 7 + 1))::INT
               AS week_offset
    FROM (SELECT DISTINCT cohort_week FROM history)
)
SELECT cohort_week, week_offset, count(DISTINCT player_id) AS cohort_players,
       round(sum(if(week = cohort_week + 7 * week_offset, spent, 0)), 2) AS revenue_usd,
       sum(if(week <= cohort_week + 7 * week_offset, spent, 0)) / cohort_players AS value_per_player
FROM offsets JOIN history USING (cohort_week)
GROUP BY cohort_week, week_offset
