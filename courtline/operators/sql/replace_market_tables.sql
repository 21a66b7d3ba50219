-- Row and distinct-key counts of the four copied tables.
WITH dummy AS (SELECT 1)
SELECT 'market_events' AS table_name, count(*) AS row_count, count(DISTINCT event_id) AS distinct_keys FROM market_events
UNION ALL SELECT 'quotes', count(*), count(DISTINCT odds_record_id) FROM quotes
UNION ALL SELECT 'scores', count(*), count(DISTINCT score_record_id) FROM scores
UNION ALL SELECT 'games', count(*), count(DISTINCT game_id) FROM games
