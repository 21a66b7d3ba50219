-- Bets, handle and distinct bettors per UTC hour of bet time and market type.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', window_start) AS window_start)
FROM (
    WITH msgs AS (
        SELECT *, try(decode(value)) AS txt FROM bet_messages
    ),
    classified AS (
        SELECT *, CASE WHEN txt IS NULL THEN 'bad_utf8'
                       WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
                       WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                       WHEN NOT list_has_all(json_keys(txt), ['bet_id', 'user_id', 'game_id', 'market_type', 'selection', 'stake', 'odds', 'bet_time']) THEN 'missing_key'
                       WHEN json_extract_string(txt, '$.bet_id') IS NULL THEN 'null_id' END AS reason
        FROM msgs
    ),
    landed AS (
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
            FROM classified WHERE reason IS NULL
        ) WHERE rn = 1
    )
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', bet_time))) AS window_start, market_type,
           count(*) AS bet_count, sum(stake) AS total_handle, count(DISTINCT user_id) AS bettor_count
    FROM landed WHERE bet_time IS NOT NULL GROUP BY 1, 2
) AS result
