-- Entry-price proxy: oldest price and point of each series, NULL update time first.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', entry_last_update) AS entry_last_update)
FROM (
    WITH ranked AS (
        SELECT *,
               row_number() OVER (
                   PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                   ORDER BY last_update ASC NULLS FIRST, odds_record_id ASC
               ) AS rn
        FROM quotes
    )
    SELECT event_id, bookmaker_title, market_key, outcome_name,
           price AS entry_price, point AS entry_point, last_update AS entry_last_update
    FROM ranked
    WHERE rn = 1
) AS result
