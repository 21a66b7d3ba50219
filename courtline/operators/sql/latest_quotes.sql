-- Newest quote of every price series, NULL update time lowest, ties to the greater record id.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', last_update) AS last_update)
FROM (
    WITH ranked AS (
        SELECT *,
               row_number() OVER (
                   PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                   ORDER BY last_update DESC NULLS LAST, odds_record_id DESC
               ) AS rn
        FROM quotes
    )
    SELECT event_id,
           CAST(timezone('America/New_York', commence_time) AS DATE) AS game_date,
           timezone('America/New_York', commence_time) AS commence_time_et,
           away_team || ' vs ' || home_team AS matchup,
           home_team, away_team, bookmaker_title, market_key, outcome_name, price, point, last_update
    FROM ranked
    WHERE rn = 1
) AS result
