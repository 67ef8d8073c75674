-- uses: enrolled_sessions, dim_players
SELECT experiment, player_type,
       count(*) FILTER (arm = 'control') AS control_n,
       count(*) FILTER (arm = 'treatment') AS treatment_n,
       avg(mins) FILTER (arm = 'control') AS control_mean,
       avg(mins) FILTER (arm = 'treatment') AS treatment_mean,
       (treatment_mean - control_mean) / nullif(control_mean, 0) * 100 AS lift_pct,
       (treatment_mean - control_mean) / nullif(sqrt(
           (var_samp(mins) FILTER (arm = 'control') + var_samp(mins) FILTER (arm = 'treatment')) / 2
       ), 0) AS cohens_d
FROM enrolled_sessions JOIN dim_players USING (player_id)
WHERE arm IN ('control', 'treatment') AND mins IS NOT NULL
GROUP BY experiment, player_type
