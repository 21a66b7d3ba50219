-- Quote team names that differ byte for byte from the event's.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
WITH dummy AS (SELECT 1)
SELECT q.event_id, 'home' AS side, q.home_team AS quoted_name, e.home_team AS event_name, count(*) AS row_count
FROM quotes q JOIN market_events e ON e.event_id = q.event_id
WHERE q.home_team IS NOT NULL AND e.home_team IS NOT NULL AND q.home_team <> e.home_team
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT q.event_id, 'away', q.away_team, e.away_team, count(*)
FROM quotes q JOIN market_events e ON e.event_id = q.event_id
WHERE q.away_team IS NOT NULL AND e.away_team IS NOT NULL AND q.away_team <> e.away_team
GROUP BY 1, 2, 3, 4
