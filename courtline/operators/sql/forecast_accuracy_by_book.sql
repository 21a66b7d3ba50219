-- Brier score and log loss of each book's last pregame moneylines over games with a winner.
WITH games AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY last_update DESC NULLS LAST, score_record_id DESC) = 1
), prices AS (
    SELECT q.event_id, q.bookmaker_title, q.outcome_name, g.home_team, g.away_team, g.home_score > g.away_score AS home_won,
           CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100) WHEN price > 0 THEN 100 / (price + 100) END AS p
    FROM quotes q JOIN games g ON q.event_id = g.event_id
    WHERE g.completed AND g.home_score <> g.away_score AND q.market_key = 'h2h' AND q.last_update < g.commence_time
    QUALIFY row_number() OVER (PARTITION BY q.event_id, q.bookmaker_title, q.outcome_name
                               ORDER BY q.last_update DESC, q.odds_record_id DESC) = 1
), forecasts AS (
    SELECT h.bookmaker_title, h.p / (h.p + a.p) AS q, CAST(h.home_won AS INT) AS y
    FROM prices h JOIN prices a ON h.event_id = a.event_id AND h.bookmaker_title = a.bookmaker_title
    WHERE h.outcome_name = h.home_team AND a.outcome_name = a.away_team AND h.p IS NOT NULL AND a.p IS NOT NULL
)
SELECT bookmaker_title, count(*) AS event_count, avg((q - y) * (q - y)) AS brier_score,
       avg(-ln(CASE WHEN y = 1 THEN q ELSE 1 - q END)) AS log_loss
FROM forecasts GROUP BY bookmaker_title
