-- uses: daily_active_players
SELECT date, strftime(date, '%b %d') AS date_label, dau,
       round_even(avg(dau) OVER (ORDER BY date ROWS 6 PRECEDING) * 10, 0) / 10 AS dau_7d
FROM daily_active_players
