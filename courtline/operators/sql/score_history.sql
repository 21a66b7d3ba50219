-- Every score snapshot without the landing column.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time, timezone('UTC', last_update) AS last_update)
FROM (
    WITH dummy AS (SELECT 1)
    SELECT score_record_id, event_id, sport_key, sport_title, commence_time, completed, home_team, away_team, home_score,
           away_score, last_update
    FROM scores
) AS result
