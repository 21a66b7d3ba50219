-- Best and worst latest price across books for each slate outcome.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
WITH latest AS (
    SELECT event_id,
           CAST(timezone('America/New_York', commence_time) AS DATE) AS game_date,
           timezone('America/New_York', commence_time) AS commence_time_et,
           away_team || ' vs ' || home_team AS matchup,
           home_team, away_team, bookmaker_title, market_key, outcome_name, price, point, last_update
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                   ORDER BY last_update DESC NULLS LAST, odds_record_id DESC) AS rn
        FROM quotes
    ) WHERE rn = 1
),
slate AS (
    SELECT * FROM latest WHERE game_date BETWEEN DATE '2026-02-28' AND DATE '2026-03-01'
),
best_rows AS (
    SELECT *, row_number() OVER (
               PARTITION BY event_id, market_key, outcome_name
               ORDER BY price DESC NULLS LAST, bookmaker_title ASC NULLS FIRST) AS rn
    FROM slate
),
worst_rows AS (
    SELECT *, row_number() OVER (
               PARTITION BY event_id, market_key, outcome_name
               ORDER BY price ASC NULLS FIRST, bookmaker_title ASC NULLS FIRST) AS rn
    FROM slate
),
best AS (
    SELECT b.event_id, b.game_date, b.commence_time_et, b.matchup,
           CASE WHEN b.game_date = DATE '2026-02-28' THEN 'today' WHEN b.game_date = DATE '2026-03-01' THEN 'tomorrow' END AS slate_bucket,
           b.market_key, b.outcome_name,
           b.bookmaker_title AS best_bookmaker, b.price AS best_price, b.point AS best_point,
           w.bookmaker_title AS worst_bookmaker, w.price AS worst_price,
           b.price - w.price AS price_gap,
           CAST(round(CAST(CAST(abs((CASE WHEN b.price < 0 THEN abs(b.price) / (abs(b.price) + 100.0) WHEN b.price IS NOT NULL THEN 100.0 / (b.price + 100.0) END) - (CASE WHEN w.price < 0 THEN abs(w.price) / (abs(w.price) + 100.0) WHEN w.price IS NOT NULL THEN 100.0 / (w.price + 100.0) END)) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS implied_prob_gap_pp
    FROM best_rows b
    LEFT JOIN worst_rows w
      ON w.rn = 1 AND w.event_id = b.event_id AND w.market_key = b.market_key AND w.outcome_name = b.outcome_name
    WHERE b.rn = 1
)
SELECT * FROM best
