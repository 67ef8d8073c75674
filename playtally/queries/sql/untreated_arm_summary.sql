-- uses: session_rows, assign_arms
SELECT arm AS group, avg(mins) AS mean, stddev_samp(mins) AS std, count(mins) AS count,
       median(mins) AS median
FROM session_rows JOIN assign_arms USING (player_id) GROUP BY arm
