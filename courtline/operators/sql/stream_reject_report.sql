-- Rejected messages per topic and reason.
WITH dummy AS (SELECT 1)
SELECT topic, reason, count(DISTINCT ("partition", "offset")) AS message_count FROM (
    SELECT topic, "partition", "offset", CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['bet_id', 'user_id', 'game_id', 'market_type', 'selection', 'stake', 'odds', 'bet_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.bet_id') IS NULL THEN 'null_id' END AS reason
    FROM (SELECT *, try(decode(value)) AS txt FROM bet_messages)
) WHERE reason IS NOT NULL GROUP BY topic, reason
UNION ALL
SELECT topic, reason, count(DISTINCT ("partition", "offset")) AS message_count FROM (
    SELECT topic, "partition", "offset", CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['odds_event_id', 'game_id', 'sportsbook', 'market_type', 'home_odds', 'away_odds', 'spread', 'total_points', 'event_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.odds_event_id') IS NULL THEN 'null_id' END AS reason
    FROM (SELECT *, try(decode(value)) AS txt FROM odds_tick_messages)
) WHERE reason IS NOT NULL GROUP BY topic, reason
UNION ALL
SELECT topic, reason, count(DISTINCT ("partition", "offset")) AS message_count FROM (
    SELECT topic, "partition", "offset", CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['game_event_id', 'game_id', 'game_status', 'home_score', 'away_score', 'event_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.game_event_id') IS NULL THEN 'null_id' END AS reason
    FROM (SELECT *, try(decode(value)) AS txt FROM game_tick_messages)
) WHERE reason IS NOT NULL GROUP BY topic, reason
