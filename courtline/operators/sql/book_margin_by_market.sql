-- Overround per book and market from latest two-way slate prices.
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
SELECT bookmaker_title, market_key, count(*) AS line_count, avg(margin) AS avg_margin, min(margin) AS min_margin,
       max(margin) AS max_margin
FROM (
    SELECT event_id, bookmaker_title, market_key, sum((CASE WHEN price < 0 THEN abs(price) / (abs(price) + 100.0) WHEN price IS NOT NULL THEN 100.0 / (price + 100.0) END)) - 1.0 AS margin
    FROM slate
    WHERE event_id IS NOT NULL AND bookmaker_title IS NOT NULL AND market_key IS NOT NULL
    GROUP BY event_id, bookmaker_title, market_key
    HAVING count(*) = 2 AND count(*) FILTER (WHERE price IS NOT NULL AND price <> 0) = 2
) GROUP BY bookmaker_title, market_key
