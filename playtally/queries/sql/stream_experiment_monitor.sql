-- uses: enrolled_sessions
SELECT d.experiment, d.arm, d.date, count(*) FILTER (s.date = d.date) AS day_observations,
       count(*) AS observations, avg(mins) AS mean_mins, stddev_samp(mins) AS std_mins
FROM (SELECT DISTINCT experiment, arm, date FROM enrolled_sessions) d
JOIN enrolled_sessions s ON s.experiment = d.experiment AND s.arm = d.arm AND s.date <= d.date
GROUP BY ALL
