-- uses: active_days
SELECT c.date,
       count(DISTINCT player_id) FILTER (a.date = c.date) AS dau,
       count(DISTINCT player_id) FILTER (a.date > c.date - 7) AS wau,
       count(DISTINCT player_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM active_days) c
LEFT JOIN active_days a ON a.date BETWEEN c.date - 29 AND c.date
GROUP BY c.date
