-- Score snapshots folded with score polls: newest arrival sets completion, scores and time.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time, timezone('UTC', last_update) AS last_update, timezone('UTC', created_at) AS created_at)
FROM (
    WITH docs AS (
        SELECT coalesce(id, 'None') || '_' || CASE WHEN last_update IS NULL OR last_update = '' THEN 'no_update' ELSE last_update END AS score_record_id,
               id AS event_id, sport_key, sport_title, TRY_CAST(CASE WHEN regexp_matches(commence_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN commence_time ELSE commence_time || 'Z' END AS TIMESTAMPTZ) AS commence_time, completed, home_team, away_team,
               CASE WHEN regexp_full_match(list_filter(scores, lambda s: s.name = home_team)[1].score, '-?[0-9]+')
                    THEN TRY_CAST(list_filter(scores, lambda s: s.name = home_team)[1].score AS BIGINT) END AS home_score,
               CASE WHEN regexp_full_match(list_filter(scores, lambda s: s.name = away_team)[1].score, '-?[0-9]+')
                    THEN TRY_CAST(list_filter(scores, lambda s: s.name = away_team)[1].score AS BIGINT) END AS away_score,
               TRY_CAST(CASE WHEN regexp_matches(last_update, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN last_update ELSE last_update || 'Z' END AS TIMESTAMPTZ) AS last_update, fetched_at AS created_at, 1 AS src, fetched_at, poll_id
        FROM score_documents
    ),
    arrivals AS (
        SELECT *, 0 AS src, NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS poll_id FROM scores
        UNION ALL BY NAME SELECT * FROM docs
    )
    SELECT f.score_record_id, f.event_id, f.sport_key, f.sport_title, f.commence_time, l.completed, f.home_team, f.away_team,
           l.home_score, l.away_score, l.last_update, f.created_at
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_record_id ORDER BY src DESC, fetched_at DESC NULLS LAST,
                                                      poll_id DESC NULLS LAST, completed DESC NULLS FIRST,
                                                      home_score DESC NULLS FIRST, away_score DESC NULLS FIRST,
                                                      last_update DESC NULLS FIRST) AS rn
                         FROM arrivals) WHERE rn = 1) l
    JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_record_id ORDER BY src, fetched_at NULLS FIRST,
                                                      poll_id NULLS FIRST, event_id NULLS FIRST) AS rn FROM arrivals) WHERE rn = 1) f
      ON f.score_record_id = l.score_record_id
) AS result
