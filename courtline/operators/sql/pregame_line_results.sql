-- Every series' last pregame price graded against the final score, with the profit of one unit.
WITH games AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_update DESC NULLS LAST, score_record_id DESC) = 1
), lines AS (
    SELECT q.*, g.home_score + g.away_score AS total,
           CASE q.outcome_name WHEN g.home_team THEN g.home_score - g.away_score WHEN g.away_team THEN g.away_score - g.home_score END AS lead
    FROM quotes q JOIN games g ON q.event_id = g.event_id
    WHERE g.completed AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND q.last_update < g.commence_time
    QUALIFY row_number() OVER (PARTITION BY q.event_id, q.bookmaker_title, q.market_key, q.outcome_name
                               ORDER BY q.last_update DESC, q.odds_record_id DESC) = 1
), margins AS (
    SELECT *, CAST(CASE WHEN market_key = 'h2h' THEN lead WHEN market_key = 'spreads' THEN lead + point
                        WHEN market_key = 'totals' AND outcome_name = 'Over' THEN total - point
                        WHEN market_key = 'totals' AND outcome_name = 'Under' THEN point - total END AS DOUBLE) AS margin
    FROM lines
)
SELECT event_id, bookmaker_title, market_key, outcome_name, price, point, timezone('UTC', last_update) AS last_update, margin,
       CASE WHEN margin > 0 THEN 'win' WHEN margin < 0 THEN 'loss' WHEN margin = 0 THEN 'push' END AS result,
       CASE WHEN price = 0 OR price IS NULL THEN NULL WHEN margin > 0 AND price > 0 THEN price / 100
            WHEN margin > 0 THEN 100 / abs(price) WHEN margin < 0 THEN -1 WHEN margin = 0 THEN 0 END AS profit
FROM margins
