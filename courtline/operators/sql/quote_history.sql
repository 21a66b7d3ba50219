-- Every price snapshot without the landing column.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time, timezone('UTC', last_update) AS last_update)
FROM (
    WITH dummy AS (SELECT 1)
    SELECT odds_record_id, event_id, sport_key, commence_time, home_team, away_team, bookmaker_key, bookmaker_title,
           market_key, outcome_name, price, point, last_update
    FROM quotes
) AS result
