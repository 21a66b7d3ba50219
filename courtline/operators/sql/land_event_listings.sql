-- Events folded with listing polls: newest listing wins, first landing time kept.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time, timezone('UTC', created_at) AS created_at)
FROM (
    WITH arrivals AS (
        SELECT event_id, sport_key, sport_title, commence_time, home_team, away_team, created_at,
               0 AS src, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS poll_id
        FROM market_events
        UNION ALL
        SELECT id, sport_key, sport_title, TRY_CAST(CASE WHEN regexp_matches(commence_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN commence_time ELSE commence_time || 'Z' END AS TIMESTAMPTZ), home_team, away_team, fetched_at, 1, fetched_at, poll_id
        FROM event_listings WHERE id IS NOT NULL AND id <> ''
    )
    SELECT l.event_id, l.sport_key, l.sport_title, l.commence_time, l.home_team, l.away_team, f.created_at
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src DESC, fetched_at DESC NULLS LAST,
                                                      poll_id DESC NULLS LAST, sport_key DESC, sport_title DESC,
                                                      commence_time DESC, home_team DESC, away_team DESC) AS rn
                         FROM arrivals) WHERE rn = 1) l
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY src, fetched_at NULLS FIRST,
                                                      poll_id NULLS FIRST) AS rn FROM arrivals) WHERE rn = 1) f
      ON f.event_id = l.event_id
) AS result
