-- uses: active_days
WITH marked AS (
    SELECT *,
           lag(date) OVER (PARTITION BY player_id ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM active_days
), runs AS (
    SELECT player_id, start, count(*) AS days, max(date) AS last_day
    FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY player_id ORDER BY date) AS start
          FROM marked)
    GROUP BY ALL
)
SELECT player_id, sum(days)::BIGINT AS active_dates, count(*) AS streaks,
       max(days) AS longest_streak, first(start ORDER BY days DESC, start) AS longest_start,
       max(if(last_day = (SELECT max(date) FROM active_days), days, 0)) AS current_streak
FROM runs GROUP BY player_id
