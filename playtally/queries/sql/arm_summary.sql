-- uses: enrolled_sessions
SELECT experiment, arm, avg(mins) AS mean_mins, stddev_samp(mins) AS std_mins,
       count(mins) AS observations, median(mins) AS median_mins
FROM enrolled_sessions GROUP BY experiment, arm
