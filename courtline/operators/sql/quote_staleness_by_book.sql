-- Per book and market: slate series whose latest price is older than six hours.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', newest_update) AS newest_update)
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
    SELECT bookmaker_title, market_key, count(*) AS series_count,
           sum(CASE WHEN last_update IS NULL OR last_update < TIMESTAMPTZ '2026-03-01 03:00:00+00' - INTERVAL 6 HOUR THEN 1 ELSE 0 END)::BIGINT AS stale_series,
           CAST(round(CAST(CAST(sum(CASE WHEN last_update IS NULL OR last_update < TIMESTAMPTZ '2026-03-01 03:00:00+00' - INTERVAL 6 HOUR THEN 1 ELSE 0 END) / count(*)::DOUBLE AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS stale_share,
           max(last_update) AS newest_update
    FROM slate GROUP BY bookmaker_title, market_key
) AS result
