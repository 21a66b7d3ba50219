-- Slate series whose newest price differs from that of the time before by more than 0.03 in implied probability.
WITH ranked AS (
    SELECT *, dense_rank() OVER (series ORDER BY last_update DESC) AS age,
           row_number() OVER (PARTITION BY event_id, bookmaker_title, market_key, outcome_name, last_update ORDER BY odds_record_id DESC) AS pick
    FROM quotes
    WHERE last_update IS NOT NULL
    WINDOW series AS (PARTITION BY event_id, bookmaker_title, market_key, outcome_name)
), pairs AS (
    SELECT n.*, CAST(timezone('America/New_York', n.commence_time) AS DATE) AS game_date,
           p.price AS previous_price, p.point AS previous_point, p.last_update AS previous_update,
           CASE WHEN n.price < 0 THEN abs(n.price) / (abs(n.price) + 100) ELSE 100 / (n.price + 100) END
           - CASE WHEN p.price < 0 THEN abs(p.price) / (abs(p.price) + 100) ELSE 100 / (p.price + 100) END AS implied_move
    FROM ranked n JOIN ranked p
      ON n.event_id IS NOT DISTINCT FROM p.event_id AND n.bookmaker_title IS NOT DISTINCT FROM p.bookmaker_title
     AND n.market_key IS NOT DISTINCT FROM p.market_key AND n.outcome_name IS NOT DISTINCT FROM p.outcome_name
    WHERE n.age = 1 AND n.pick = 1 AND p.age = 2 AND p.pick = 1 AND n.price != 0 AND p.price != 0
)
SELECT event_id, game_date, away_team || ' vs ' || home_team AS matchup, bookmaker_title, market_key, outcome_name,
       previous_price, previous_point, previous_update, price, point, last_update, implied_move
FROM pairs
WHERE game_date BETWEEN DATE '2026-02-28' AND DATE '2026-03-01' AND abs(implied_move) > 0.03
