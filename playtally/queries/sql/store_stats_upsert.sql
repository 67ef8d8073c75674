-- uses: ingest_store_stats
WITH updates AS (
    SELECT u.* EXCLUDE (response_id), fetched_at
    FROM ingest_store_stats u JOIN store_responses USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY u.app_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *, if(app_id IN (SELECT app_id FROM store_stats), 'updated', 'inserted') AS outcome
FROM updates
UNION ALL
SELECT * REPLACE (if(isnan(price_usd), NULL, price_usd) AS price_usd), NULL, 'kept'
FROM store_stats ANTI JOIN updates USING (app_id)
