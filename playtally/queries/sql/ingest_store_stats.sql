WITH parsed AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS j
    FROM store_responses WHERE http_status = 200
)
SELECT response_id, app_id,
       if(json_exists(j, 'name'), j ->> 'name', requested_name) AS name,
       if(json_exists(j, 'owners'), j ->> 'owners', '0 .. 0') AS owners_estimate,
       if(json_exists(j, 'players_2weeks'), TRY_CAST(j ->> 'players_2weeks' AS BIGINT), 0)
           AS players_2weeks,
       if(json_exists(j, 'players_forever'), TRY_CAST(j ->> 'players_forever' AS BIGINT), 0)
           AS players_forever,
       if(json_exists(j, 'average_2weeks'), TRY_CAST(j ->> 'average_2weeks' AS BIGINT), 0)
           AS average_2weeks_mins,
       if(json_exists(j, 'median_2weeks'), TRY_CAST(j ->> 'median_2weeks' AS BIGINT), 0)
           AS median_2weeks_mins,
       if(json_exists(j, 'average_forever'), TRY_CAST(j ->> 'average_forever' AS BIGINT), 0)
           AS average_forever_mins,
       if(json_exists(j, 'median_forever'), TRY_CAST(j ->> 'median_forever' AS BIGINT), 0)
           AS median_forever_mins,
       if(json_exists(j, 'positive'), TRY_CAST(j ->> 'positive' AS BIGINT), 0)
           AS positive_reviews,
       if(json_exists(j, 'negative'), TRY_CAST(j ->> 'negative' AS BIGINT), 0)
           AS negative_reviews,
       round_even(if(json_exists(j, 'price'), TRY_CAST(j ->> 'price' AS DOUBLE), 0) / 100 * 100, 0)
           / 100 AS price_usd
FROM parsed
WHERE json_type(j) = 'OBJECT' AND price_usd IS NOT NULL
