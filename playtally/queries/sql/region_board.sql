-- uses: regional_stats
SELECT row_number() OVER (ORDER BY players DESC, region NULLS LAST)::INT AS board_rank,
       region, players, round_even(avg_session_mins, 0)::BIGINT AS avg_mins,
       round_even(players / nullif(max(players) OVER (), 0) * 100, 0)::INT AS pct_of_max
FROM regional_stats
