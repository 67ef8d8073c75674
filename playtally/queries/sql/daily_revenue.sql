-- uses: event_rows
WITH days AS (
    SELECT date,
           count(DISTINCT player_id) FILTER (event_type = 'session_start') AS dau,
           count(DISTINCT player_id) FILTER (event_type = 'purchase') AS payers,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           round(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0), 2)
               AS revenue_usd
    FROM event_rows WHERE event_type IN ('session_start', 'purchase') GROUP BY ALL
)
SELECT *, revenue_usd / nullif(dau, 0) AS revenue_per_dau,
       revenue_usd / nullif(payers, 0) AS revenue_per_payer,
       round(sum(revenue_usd) OVER (ORDER BY date), 2) AS cumulative_usd
FROM days
