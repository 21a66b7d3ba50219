-- Snapshots per UTC day and book, with late landings and the largest lag.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
WITH dummy AS (SELECT 1)
SELECT CAST(timezone('UTC', last_update) AS DATE) AS snapshot_date, bookmaker_key, count(*) AS snapshot_rows,
       count(DISTINCT event_id) AS events,
       sum(CASE WHEN epoch_us(created_at) - epoch_us(last_update) > 3600000000 THEN 1 ELSE 0 END)::BIGINT AS late_rows,
       CAST(trunc(max(epoch_us(created_at) - epoch_us(last_update)) / 1000000.0) AS BIGINT) AS max_landing_lag_seconds
FROM quotes GROUP BY 1, 2
