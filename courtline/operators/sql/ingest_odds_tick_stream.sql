-- Odds-updates topic landed: first valid message per odds event id.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', event_time) AS event_time, timezone('UTC', ingested_at) AS ingested_at)
FROM (
    WITH msgs AS (
        SELECT *, try(decode(value)) AS txt FROM odds_tick_messages
    ),
    classified AS (
        SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                       WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                       WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                       WHEN NOT list_has_all(json_keys(txt), ['odds_event_id', 'game_id', 'sportsbook', 'market_type', 'home_odds', 'away_odds', 'spread', 'total_points', 'event_time']) THEN 'missing_key'
                       WHEN json_extract_string(txt, '$.odds_event_id') IS NULL THEN 'null_id' END AS reason
        FROM msgs
    ),
    landed AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT json_extract_string(txt, '$.odds_event_id') AS odds_event_id,
               json_extract_string(txt, '$.game_id') AS game_id,
               json_extract_string(txt, '$.sportsbook') AS sportsbook,
               json_extract_string(txt, '$.market_type') AS market_type,
               TRY_CAST(json_extract_string(txt, '$.home_odds') AS DOUBLE) AS home_odds,
               TRY_CAST(json_extract_string(txt, '$.away_odds') AS DOUBLE) AS away_odds,
               TRY_CAST(json_extract_string(txt, '$.spread') AS DOUBLE) AS spread,
               TRY_CAST(json_extract_string(txt, '$.total_points') AS DOUBLE) AS total_points,
               timezone('UTC', TRY_CAST(json_extract_string(txt, '$.event_time') AS TIMESTAMP)) AS event_time,
                   "timestamp" AS ingested_at,
                   row_number() OVER (PARTITION BY json_extract_string(txt, '$.odds_event_id')
                                      ORDER BY "timestamp", "partition", "offset") AS rn
            FROM classified WHERE reason IS NULL
        ) WHERE rn = 1
    )
    SELECT * FROM landed
) AS result
