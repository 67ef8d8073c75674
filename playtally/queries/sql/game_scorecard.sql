-- uses: dim_players, games_by_title
SELECT favorite_game AS game, count(*) AS players, count(*) FILTER (total_purchases > 0) AS payers,
       avg(is_churned::INT) AS churn_rate, avg(total_playtime_mins) / 60 AS hours_per_player,
       avg(total_spent_usd) AS spend_per_player, primary_genre, review_sentiment, price_usd
FROM dim_players LEFT JOIN games_by_title ON favorite_game = game_name
WHERE favorite_game IS NOT NULL
GROUP BY ALL
