-- uses: ingest_store_stats, session_rows
WITH observations AS (
    SELECT app_id, fetched_at, requested_name AS title, price_usd
    FROM ingest_store_stats JOIN store_responses USING (response_id, app_id)
    WHERE json_exists(if(json_valid(body), body, 'null'), 'price')
    QUALIFY response_id = max(response_id) OVER (PARTITION BY app_id, fetched_at)
), starts AS (
    SELECT *, lag(price_usd) OVER (PARTITION BY app_id ORDER BY fetched_at) AS previous_price_usd
    FROM observations QUALIFY previous_price_usd IS DISTINCT FROM price_usd
), periods AS (
    SELECT app_id, fetched_at AS valid_from,
           lead(fetched_at) OVER (PARTITION BY app_id ORDER BY fetched_at) AS valid_to,
           title, price_usd, previous_price_usd
    FROM starts
), played AS (
    SELECT game, player_id, event_ts, min(event_ts) OVER (PARTITION BY game, player_id) AS debut
    FROM session_rows
)
SELECT app_id, valid_from, valid_to, title, price_usd, previous_price_usd,
       count(event_ts) AS sessions,
       count(DISTINCT player_id) AS players,
       count(DISTINCT player_id) FILTER (debut >= valid_from) AS new_players,
       sessions / ((epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6) AS sessions_per_day
FROM periods LEFT JOIN played
    ON game = title AND event_ts >= valid_from AND event_ts < coalesce(valid_to, 'infinity')
GROUP BY app_id, valid_from, valid_to, title, price_usd, previous_price_usd
