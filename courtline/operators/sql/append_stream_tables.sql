-- Row and distinct-id counts of the three landed stream tables.
WITH bmsgs AS (
    SELECT *, try(decode(value)) AS txt FROM bet_messages
),
bclassified AS (
    SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['bet_id', 'user_id', 'game_id', 'market_type', 'selection', 'stake', 'odds', 'bet_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.bet_id') IS NULL THEN 'null_id' END AS reason
    FROM bmsgs
),
blanded AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT json_extract_string(txt, '$.bet_id') AS bet_id,
           json_extract_string(txt, '$.user_id') AS user_id,
           json_extract_string(txt, '$.game_id') AS game_id,
           json_extract_string(txt, '$.market_type') AS market_type,
           json_extract_string(txt, '$.selection') AS selection,
           TRY_CAST(json_extract_string(txt, '$.stake') AS DECIMAL(18,2)) AS stake,
           TRY_CAST(json_extract_string(txt, '$.odds') AS DOUBLE) AS odds,
           timezone('UTC', TRY_CAST(json_extract_string(txt, '$.bet_time') AS TIMESTAMP)) AS bet_time,
               "timestamp" AS ingested_at,
               row_number() OVER (PARTITION BY json_extract_string(txt, '$.bet_id')
                                  ORDER BY "timestamp", "partition", "offset") AS rn
        FROM bclassified WHERE reason IS NULL
    ) WHERE rn = 1
),
omsgs AS (
    SELECT *, try(decode(value)) AS txt FROM odds_tick_messages
),
oclassified AS (
    SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['odds_event_id', 'game_id', 'sportsbook', 'market_type', 'home_odds', 'away_odds', 'spread', 'total_points', 'event_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.odds_event_id') IS NULL THEN 'null_id' END AS reason
    FROM omsgs
),
olanded AS (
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
        FROM oclassified WHERE reason IS NULL
    ) WHERE rn = 1
),
gmsgs AS (
    SELECT *, try(decode(value)) AS txt FROM game_tick_messages
),
gclassified AS (
    SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                   WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                   WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                   WHEN NOT list_has_all(json_keys(txt), ['game_event_id', 'game_id', 'game_status', 'home_score', 'away_score', 'event_time']) THEN 'missing_key'
                   WHEN json_extract_string(txt, '$.game_event_id') IS NULL THEN 'null_id' END AS reason
    FROM gmsgs
),
glanded AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT json_extract_string(txt, '$.game_event_id') AS game_event_id,
           json_extract_string(txt, '$.game_id') AS game_id,
           json_extract_string(txt, '$.game_status') AS game_status,
           TRY_CAST(json_extract_string(txt, '$.home_score') AS BIGINT) AS home_score,
           TRY_CAST(json_extract_string(txt, '$.away_score') AS BIGINT) AS away_score,
           timezone('UTC', TRY_CAST(json_extract_string(txt, '$.event_time') AS TIMESTAMP)) AS event_time,
               "timestamp" AS ingested_at,
               row_number() OVER (PARTITION BY json_extract_string(txt, '$.game_event_id')
                                  ORDER BY "timestamp", "partition", "offset") AS rn
        FROM gclassified WHERE reason IS NULL
    ) WHERE rn = 1
)
SELECT 'bets' AS table_name, count(*) AS row_count, count(DISTINCT bet_id) AS distinct_ids FROM blanded
UNION ALL SELECT 'odds_ticks', count(*), count(DISTINCT odds_event_id) FROM olanded
UNION ALL SELECT 'game_ticks', count(*), count(DISTINCT game_event_id) FROM glanded
