-- Quotes plus the polls' unseen snapshots, each at its first arrival.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', commence_time) AS commence_time, timezone('UTC', last_update) AS last_update, timezone('UTC', created_at) AS created_at)
FROM (
    WITH bulk_polls AS (
        SELECT DISTINCT poll_id FROM odds_documents WHERE request = 'bulk'
    ),
    chosen AS (
        SELECT * FROM odds_documents WHERE request = 'bulk'
        UNION ALL
        SELECT d.* FROM odds_documents d
        WHERE d.request = 'event' AND d.id IS NOT NULL AND d.id <> '' AND coalesce(len(d.bookmakers), 0) > 0
          AND d.poll_id NOT IN (SELECT poll_id FROM bulk_polls)
          AND EXISTS (SELECT 1 FROM event_listings l WHERE l.poll_id = d.poll_id AND l.id = d.id)
    ),
    books AS (
        SELECT c.*, b.b, b.bpos FROM chosen c, LATERAL (SELECT unnest(c.bookmakers) AS b, generate_subscripts(c.bookmakers, 1) AS bpos) b
    ),
    markets AS (
        SELECT k.*, m.m, m.mpos FROM books k, LATERAL (SELECT unnest(k.b.markets) AS m, generate_subscripts(k.b.markets, 1) AS mpos) m
    ),
    outcomes AS (
        SELECT k.*, o.o, o.opos FROM markets k, LATERAL (SELECT unnest(k.m.outcomes) AS o, generate_subscripts(k.m.outcomes, 1) AS opos) o
    ),
    flat AS (
        SELECT coalesce(id, 'None') || '_' || coalesce(b.key, 'None') || '_' || coalesce(m.key, 'None') || '_'
                 || coalesce(o.name, 'None') || '_' || coalesce(m.last_update, 'None') AS odds_record_id,
               id AS event_id, sport_key, TRY_CAST(CASE WHEN regexp_matches(commence_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN commence_time ELSE commence_time || 'Z' END AS TIMESTAMPTZ) AS commence_time, home_team, away_team,
               b.key AS bookmaker_key, b.title AS bookmaker_title, m.key AS market_key, o.name AS outcome_name,
               o.price AS price, o.point AS point, TRY_CAST(CASE WHEN regexp_matches(m.last_update, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN m.last_update ELSE m.last_update || 'Z' END AS TIMESTAMPTZ) AS last_update, fetched_at AS created_at,
               row_number() OVER (PARTITION BY odds_record_id ORDER BY fetched_at, poll_id, id, bpos, mpos, opos) AS rn
        FROM outcomes
    )
    SELECT odds_record_id, event_id, sport_key, commence_time, home_team, away_team, bookmaker_key, bookmaker_title,
           market_key, outcome_name, price, point, last_update, created_at FROM quotes
    UNION ALL
    SELECT odds_record_id, event_id, sport_key, commence_time, home_team, away_team, bookmaker_key, bookmaker_title,
           market_key, outcome_name, price, point, last_update, created_at
    FROM flat f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM quotes q WHERE q.odds_record_id = f.odds_record_id)
) AS result
