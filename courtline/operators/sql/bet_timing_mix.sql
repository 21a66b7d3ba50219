-- Bets, handle and mean stake, live versus pregame by current game status.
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
),
bwg AS (
    SELECT b.bet_id, b.user_id, b.game_id, g.game_date, g.home_team, g.away_team, b.market_type, b.selection,
           b.stake, b.odds, b.bet_time, b.ingested_at
    FROM landed b LEFT JOIN games g ON g.game_id = b.game_id
)
SELECT CASE WHEN g.game_status = 'in_progress' THEN 'live' ELSE 'pregame' END AS bet_timing,
       count(*) AS total_bets, sum(b.stake) AS total_handle, avg(b.stake) AS avg_stake
FROM bwg b LEFT JOIN games g ON g.game_id = b.game_id GROUP BY 1
