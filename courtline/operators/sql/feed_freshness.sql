-- Rows, newest observation and its age at 2026-03-01T03:00:00Z per source table.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', newest_time) AS newest_time)
FROM (
    WITH dummy AS (SELECT 1)
    SELECT source, row_count, newest_time,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-01 03:00:00+00') - epoch_us(newest_time)) / 1000000.0) AS BIGINT) AS age_seconds
    FROM (
        SELECT 'quotes' AS source, count(*) AS row_count, max(last_update) AS newest_time FROM quotes
        UNION ALL SELECT 'scores', count(*), max(last_update) FROM scores
        UNION ALL SELECT 'market_events', count(*), max(created_at) FROM market_events
        UNION ALL SELECT 'games', count(*), max(created_at) FROM games
        UNION ALL SELECT 'odds_documents', count(*), max(fetched_at) FROM odds_documents
        UNION ALL SELECT 'event_listings', count(*), max(fetched_at) FROM event_listings
        UNION ALL SELECT 'score_documents', count(*), max(fetched_at) FROM score_documents
        UNION ALL SELECT 'schedule_pages', count(*), max(fetched_at) FROM schedule_pages
        UNION ALL SELECT 'bet_messages', count(*), max("timestamp") FROM bet_messages
        UNION ALL SELECT 'odds_tick_messages', count(*), max("timestamp") FROM odds_tick_messages
        UNION ALL SELECT 'game_tick_messages', count(*), max("timestamp") FROM game_tick_messages
    )
) AS result
