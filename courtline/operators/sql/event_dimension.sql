-- Events with New York start time, game date and an away-vs-home label.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time)
FROM (
    SELECT event_id, sport_key, sport_title, commence_time,
           timezone('America/New_York', commence_time) AS commence_time_et,
           CAST(timezone('America/New_York', commence_time) AS DATE) AS game_date,
           home_team, away_team,
           away_team || ' vs ' || home_team AS matchup
    FROM market_events
) AS result
