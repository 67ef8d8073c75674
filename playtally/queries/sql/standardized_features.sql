-- uses: churn_features
SELECT player_id,
       coalesce((COLUMNS('^(total|avg|days)_.*') - avg(COLUMNS('^(total|avg|days)_.*')) OVER ())
                / nullif(stddev_pop(COLUMNS('^(total|avg|days)_.*')) OVER (), 0), 0) AS '\0'
FROM churn_features
