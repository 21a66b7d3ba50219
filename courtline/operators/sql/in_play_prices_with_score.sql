-- Each timed price beside the newest score of its event that is not later.
WITH states AS (
    SELECT event_id, last_update AS score_time, home_score, away_score, completed
    FROM scores
    WHERE last_update IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, last_update ORDER BY score_record_id DESC) = 1
)
SELECT odds_record_id, q.event_id, bookmaker_title, market_key, outcome_name, price, point, last_update,
       home_score, away_score, completed, score_time
FROM quotes q ASOF JOIN states s ON q.event_id = s.event_id AND q.last_update >= s.score_time
