-- Books quoting each slate event and market and the freshness of their prices.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', newest_update) AS newest_update, timezone('UTC', oldest_update) AS oldest_update)
FROM (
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
    SELECT s.event_id, s.market_key, n.game_date, n.matchup, s.books_quoting, s.outcome_rows, s.newest_update,
           s.oldest_update
    FROM (
        SELECT event_id, market_key, count(DISTINCT bookmaker_title) AS books_quoting, count(*) AS outcome_rows,
               max(last_update) AS newest_update, min(last_update) AS oldest_update
        FROM slate GROUP BY event_id, market_key
    ) s
    JOIN (
        SELECT * FROM (
            SELECT event_id, market_key, game_date, matchup, row_number() OVER (
                       PARTITION BY event_id, market_key
                       ORDER BY last_update DESC NULLS LAST, bookmaker_title ASC NULLS FIRST,
                                outcome_name ASC NULLS FIRST) AS rn
            FROM slate
        ) WHERE rn = 1
    ) n ON n.event_id IS NOT DISTINCT FROM s.event_id AND n.market_key IS NOT DISTINCT FROM s.market_key
) AS result
