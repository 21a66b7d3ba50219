-- Opening versus closing price per series, snapshots and price moves.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
WITH dummy AS (SELECT 1)
SELECT o.event_id, o.bookmaker_title, o.market_key, o.outcome_name,
       o.price AS entry_price, o.point AS entry_point, c.price AS closing_price, c.point AS closing_point,
       c.price - o.price AS price_change, (CASE WHEN c.price < 0 THEN abs(c.price) / (abs(c.price) + 100.0) WHEN c.price IS NOT NULL THEN 100.0 / (c.price + 100.0) END) - (CASE WHEN o.price < 0 THEN abs(o.price) / (abs(o.price) + 100.0) WHEN o.price IS NOT NULL THEN 100.0 / (o.price + 100.0) END) AS implied_change,
       m.snapshot_count, m.price_moves
FROM (
    SELECT * FROM (SELECT *, row_number() OVER (
               PARTITION BY event_id, bookmaker_title, market_key, outcome_name
               ORDER BY last_update ASC NULLS FIRST, odds_record_id ASC) AS rn FROM quotes) WHERE rn = 1
) o
JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (
               PARTITION BY event_id, bookmaker_title, market_key, outcome_name
               ORDER BY last_update DESC NULLS LAST, odds_record_id DESC) AS rn FROM quotes) WHERE rn = 1
) c ON c.event_id IS NOT DISTINCT FROM o.event_id AND c.bookmaker_title IS NOT DISTINCT FROM o.bookmaker_title
   AND c.market_key IS NOT DISTINCT FROM o.market_key AND c.outcome_name IS NOT DISTINCT FROM o.outcome_name
JOIN (
    SELECT event_id, bookmaker_title, market_key, outcome_name, count(*) AS snapshot_count,
           sum(CASE WHEN last_update IS NOT NULL AND prev_timed AND price IS DISTINCT FROM prev_price THEN 1 ELSE 0 END)::BIGINT
             AS price_moves
    FROM (
        SELECT *, lag(price) OVER w AS prev_price, coalesce(lag(last_update IS NOT NULL) OVER w, false) AS prev_timed
        FROM quotes
        WINDOW w AS (PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                     ORDER BY last_update ASC NULLS FIRST, odds_record_id ASC)
    ) GROUP BY event_id, bookmaker_title, market_key, outcome_name
) m ON m.event_id IS NOT DISTINCT FROM o.event_id AND m.bookmaker_title IS NOT DISTINCT FROM o.bookmaker_title
   AND m.market_key IS NOT DISTINCT FROM o.market_key AND m.outcome_name IS NOT DISTINCT FROM o.outcome_name
