SELECT week, sum(n), list(player_id ORDER BY player_id), list(n ORDER BY player_id)
FROM (SELECT date_trunc('week', event_ts)::DATE AS week, player_id, count(*) AS n
      FROM player_events WHERE player_id IS NOT NULL GROUP BY ALL)
GROUP BY week ORDER BY week
