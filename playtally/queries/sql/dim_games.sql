-- uses: normalized_catalog, normalized_store
WITH games AS (
    SELECT row_number() OVER (ORDER BY game_id, app_id) AS game_key,
           c.name AS game_name,
           coalesce(nullif(genres, ''), 'Unknown') AS genre,
           coalesce(nullif(platforms, ''), 'Unknown') AS platform_tags,
           coalesce(nullif(esrb_rating, ''), 'Not Rated') AS esrb_rating,
           round_even(if(NOT isnan(rating), rating, 0) * 100, 0) / 100 AS catalog_rating,
           trunc(if(NOT isnan(metacritic), metacritic, 0))::BIGINT AS metacritic_score,
           trunc(if(NOT isnan(playtime_avg_hrs), playtime_avg_hrs, 0))::BIGINT AS avg_playtime_hrs,
           round_even(if(NOT isnan(price_usd), price_usd, 0) * 100, 0) / 100 AS price_usd,
           coalesce(positive_reviews, 0) AS positive_reviews,
           coalesce(negative_reviews, 0) AS negative_reviews,
           coalesce(players_2weeks, 0) AS players_2weeks,
           if(regexp_full_match(released, '\d{4}-\d\d-\d\d'), TRY_CAST(released AS DATE), NULL)
               AS released
    FROM normalized_catalog c LEFT JOIN normalized_store USING (normalized)
)
SELECT *,
       if(positive_reviews + negative_reviews > 0,
          round_even(positive_reviews / (positive_reviews + negative_reviews) * 100 * 10, 0) / 10,
          0) AS review_sentiment,
       regexp_replace(split_part(genre, ',', 1), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           AS primary_genre
FROM games
