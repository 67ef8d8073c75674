-- uses: active_days
WITH members AS (
    SELECT player_id, min(week) AS cohort_week FROM active_days GROUP BY player_id
), chances AS (
    SELECT *, unnest(range(((SELECT max(week) FROM active_days) - cohort_week) // 7 + 1))::INT
                  AS week_offset
    FROM members
)
SELECT cohort_week, week_offset, count(DISTINCT c.player_id) AS cohort_players,
       count(DISTINCT a.player_id) AS active_players, active_players / cohort_players AS retention
FROM chances c
LEFT JOIN active_days a ON a.player_id = c.player_id AND a.week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
