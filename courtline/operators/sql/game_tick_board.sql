-- Current status and score per game from its newest game tick.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', last_event_time) AS last_event_time)
FROM (
    WITH msgs AS (
        SELECT *, try(decode(value)) AS txt FROM game_tick_messages
    ),
    classified AS (
        SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                       WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                       WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                       WHEN NOT list_has_all(json_keys(txt), ['game_event_id', 'game_id', 'game_status', 'home_score', 'away_score', 'event_time']) THEN 'missing_key'
                       WHEN json_extract_string(txt, '$.game_event_id') IS NULL THEN 'null_id' END AS reason
        FROM msgs
    ),
    landed AS (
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
            FROM classified WHERE reason IS NULL
        ) WHERE rn = 1
    )
    SELECT t.game_id, g.game_date, t.game_status, t.home_score, t.away_score, t.event_time AS last_event_time, t.n AS tick_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY event_time DESC NULLS LAST, game_event_id DESC) AS rk,
               count(*) OVER (PARTITION BY game_id) AS n
        FROM landed
    ) t LEFT JOIN games g ON g.game_id = t.game_id
    WHERE t.rk = 1
) AS result
