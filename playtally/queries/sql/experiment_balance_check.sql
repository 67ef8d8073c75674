-- uses: enrolments
SELECT experiment,
       count(*) FILTER (arm = 'control') AS control_players,
       count(*) FILTER (arm = 'treatment') AS treatment_players,
       count(*) - control_players - treatment_players AS other_players,
       count(*) FILTER (arms > 1) AS crossed_players,
       (control_players - treatment_players) ** 2 / nullif(control_players + treatment_players, 0)
           AS chi_square,
       chi_square > 3.841459 AS is_unbalanced
FROM enrolments
JOIN (SELECT experiment, player_id, count(DISTINCT arm) AS arms
      FROM experiment_assignments GROUP BY ALL) USING (experiment, player_id)
GROUP BY experiment
