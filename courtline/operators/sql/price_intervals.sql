-- Runs of snapshots with one price and point, each until the next run starts.
WITH snapshots AS (
    SELECT event_id, bookmaker_title, market_key, outcome_name, last_update, price, point
    FROM quotes
    WHERE last_update IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, bookmaker_title, market_key, outcome_name, last_update ORDER BY odds_record_id DESC) = 1
), marked AS (
    SELECT *, CASE WHEN row_number() OVER series = 1 OR price IS DISTINCT FROM lag(price) OVER series
                     OR point IS DISTINCT FROM lag(point) OVER series THEN 1 ELSE 0 END AS starts
    FROM snapshots
    WINDOW series AS (PARTITION BY event_id, bookmaker_title, market_key, outcome_name ORDER BY last_update)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY event_id, bookmaker_title, market_key, outcome_name ORDER BY last_update) AS run
    FROM marked
)
SELECT event_id, bookmaker_title, market_key, outcome_name, min(last_update) AS valid_from,
       lead(min(last_update)) OVER (PARTITION BY event_id, bookmaker_title, market_key, outcome_name ORDER BY run) AS valid_to,
       any_value(price) AS price, any_value(point) AS point, count(*) AS snapshot_count
FROM runs
GROUP BY event_id, bookmaker_title, market_key, outcome_name, run
