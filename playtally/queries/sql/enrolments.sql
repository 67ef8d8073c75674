SELECT experiment, player_id, arm, assigned_at
FROM experiment_assignments
QUALIFY row_number() OVER (PARTITION BY experiment, player_id
                           ORDER BY assigned_at, assignment_id) = 1
