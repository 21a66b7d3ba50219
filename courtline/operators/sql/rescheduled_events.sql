-- Events with two or more distinct start times across events, quotes and listings.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', earliest_start) AS earliest_start, timezone('UTC', latest_start) AS latest_start, timezone('UTC', current_start) AS current_start)
FROM (
    WITH listed AS (
        SELECT id AS event_id, TRY_CAST(CASE WHEN regexp_matches(commence_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN commence_time ELSE commence_time || 'Z' END AS TIMESTAMPTZ) AS start, fetched_at, poll_id
        FROM event_listings WHERE id IS NOT NULL AND trim(id) <> ''
    ),
    starts AS (
        SELECT event_id, commence_time AS start FROM market_events
        UNION ALL SELECT event_id, commence_time FROM quotes
        UNION ALL SELECT event_id, start FROM listed
    )
    SELECT s.event_id, s.distinct_start_times, s.earliest_start, s.latest_start,
           coalesce(l.start, e.commence_time) AS current_start
    FROM (
        SELECT event_id, count(DISTINCT start) AS distinct_start_times, min(start) AS earliest_start, max(start) AS latest_start
        FROM starts WHERE start IS NOT NULL AND event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT start) >= 2
    ) s
    LEFT JOIN (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, poll_id DESC, start DESC) AS rn
                       FROM listed WHERE start IS NOT NULL) WHERE rn = 1
    ) l ON l.event_id = s.event_id
    LEFT JOIN market_events e ON e.event_id = s.event_id
) AS result
