WITH parsed AS (
    SELECT response_id, if(json_valid(body), body, 'null')::JSON AS j
    FROM catalog_responses WHERE http_status = 200
), listed AS (
    SELECT *,
           coalesce(json_type(j, '$.genres'), 'ARRAY') AS genres_type,
           coalesce(json_type(j, '$.platforms'), 'ARRAY') AS platforms_type,
           [json_extract(entry, '$.name') FOR entry IN json_extract(j, '$.genres[*]')]
               AS genre_names,
           [json_extract(entry, '$.platform.name') FOR entry IN json_extract(j, '$.platforms[*]')]
               AS platform_names
    FROM parsed WHERE json_type(j) = 'OBJECT'
)
SELECT response_id,
       TRY_CAST(j ->> 'id' AS BIGINT) AS game_id,
       j ->> 'slug' AS slug,
       j ->> 'name' AS name,
       j ->> 'released' AS released,
       TRY_CAST(j ->> 'rating' AS DOUBLE) AS rating,
       TRY_CAST(j ->> 'ratings_count' AS BIGINT) AS ratings_count,
       TRY_CAST(j ->> 'metacritic' AS DOUBLE) AS metacritic,
       TRY_CAST(j ->> 'playtime' AS DOUBLE) AS playtime_avg_hrs,
       coalesce(array_to_string([(n ->> '$') FOR n IN genre_names], ', '), '') AS genres,
       coalesce(array_to_string([(n ->> '$') FOR n IN platform_names], ', '), '') AS platforms,
       j ->> '$.esrb_rating.name' AS esrb_rating
FROM listed
WHERE genres_type = 'ARRAY' AND platforms_type = 'ARRAY'
  AND [n FOR n IN list_concat(genre_names, platform_names)
       IF json_type(n) IS DISTINCT FROM 'VARCHAR'] = []
