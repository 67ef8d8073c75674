-- uses: churn_features
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM (UNPIVOT churn_features ON COLUMNS(* EXCLUDE (player_id, label))
          INTO NAME feature VALUE value)
)
SELECT feature, count(*) FILTER (label = 1) AS churned, count(*) FILTER (label = 0) AS retained,
       avg(value) FILTER (label = 1) AS churned_mean,
       avg(value) FILTER (label = 0) AS retained_mean,
       (sum(mid_rank) FILTER (label = 1) - churned * (churned + 1) / 2)
           / nullif(churned * retained, 0) AS roc_auc
FROM ranked GROUP BY feature
