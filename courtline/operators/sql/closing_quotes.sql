-- Closing-line proxy: newest price and point of each series.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', closing_last_update) AS closing_last_update)
FROM (
    WITH ranked AS (
        SELECT *,
               row_number() OVER (
                   PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                   ORDER BY last_update DESC NULLS LAST, odds_record_id DESC
               ) AS rn
        FROM quotes
    )
    SELECT event_id, bookmaker_title, market_key, outcome_name,
           price AS closing_price_proxy, point AS closing_point_proxy, last_update AS closing_last_update
    FROM ranked
    WHERE rn = 1
) AS result
