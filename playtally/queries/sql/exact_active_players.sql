-- uses: session_rows
SELECT region, grain, if(grain = 'all', NULL, date_trunc(unit, date))::DATE,
       count(*), count(DISTINCT player_id)
FROM session_rows,
     (VALUES ('day', 'day'), ('week', 'week'), ('month', 'month'), ('all', 'day'))
         AS grains(grain, unit)
GROUP BY ALL
