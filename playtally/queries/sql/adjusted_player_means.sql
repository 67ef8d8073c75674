-- uses: enrolments, session_rows
SELECT experiment, arm, y - coalesce(regr_slope(y, x) OVER same * (x - avg(x) OVER same), 0)
FROM (SELECT experiment, arm,
             avg(mins) FILTER (event_ts >= assigned_at AND arm <> 'holdout') AS y,
             avg(mins) FILTER (event_ts < assigned_at) + 0 * y AS x
      FROM enrolments LEFT JOIN session_rows USING (player_id)
      GROUP BY experiment, arm, player_id)
WINDOW same AS (PARTITION BY experiment)
