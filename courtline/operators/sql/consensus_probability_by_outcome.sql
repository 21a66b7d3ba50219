-- Cross-book consensus of implied probability per slate outcome.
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
)
SELECT event_id, market_key, outcome_name, count(*) AS book_count,
       avg((CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100.0) WHEN price IS NOT NULL THEN 100.0 / (price + 100.0) END)) AS consensus_prob, stddev_samp((CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100.0) WHEN price IS NOT NULL THEN 100.0 / (price + 100.0) END)) AS prob_stddev,
       min((CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100.0) WHEN price IS NOT NULL THEN 100.0 / (price + 100.0) END)) AS min_prob, max((CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100.0) WHEN price IS NOT NULL THEN 100.0 / (price + 100.0) END)) AS max_prob
FROM slate WHERE price IS NOT NULL AND price <> 0
GROUP BY event_id, market_key, outcome_name
