-- Live rows priced in the last six hours and today's finished games.
-- Reporting instant 2026-03-01T03:00:00Z: New York date 2026-02-28, slate 2026-02-28 and 2026-03-01.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', odds_last_update) AS odds_last_update)
FROM (
    WITH res AS (
        SELECT event_id, home_team, away_team, home_score, away_score, completed,
               CASE WHEN home_score > away_score THEN home_team
                    WHEN away_score > home_score THEN away_team ELSE 'push' END AS winning_team
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY event_id ORDER BY last_update DESC NULLS LAST, score_record_id DESC) AS rn
            FROM scores
        ) WHERE rn = 1
    ),
    ev AS (
        SELECT event_id, sport_key, sport_title, commence_time,
               timezone('America/New_York', commence_time) AS commence_time_et,
               CAST(timezone('America/New_York', commence_time) AS DATE) AS game_date,
               home_team, away_team, away_team || ' vs ' || home_team AS matchup
        FROM market_events
    ),
    board AS (
        SELECT ev.event_id, ev.game_date, ev.commence_time_et, ev.home_team, ev.away_team, ev.matchup,
               CASE WHEN r.completed THEN 'final'
                    WHEN (r.home_score IS NOT NULL OR r.away_score IS NOT NULL)
                         AND q.last_update > TIMESTAMPTZ '2026-03-01 03:00:00+00' - INTERVAL 7 HOUR THEN 'live'
                    WHEN ev.game_date BETWEEN DATE '2026-02-28' AND DATE '2026-03-01' THEN 'pregame'
                    ELSE 'historical' END AS game_state,
               r.home_score, r.away_score, q.bookmaker_title, q.outcome_name,
               q.price AS latest_h2h_price, q.last_update AS odds_last_update
        FROM ev
        JOIN (
            SELECT *, row_number() OVER (
                       PARTITION BY event_id, bookmaker_title, outcome_name
                       ORDER BY last_update DESC NULLS LAST, odds_record_id DESC) AS rn
            FROM quotes WHERE market_key = 'h2h'
        ) q ON q.event_id = ev.event_id AND q.rn = 1
        LEFT JOIN res r ON r.event_id = ev.event_id
    )
    SELECT event_id, game_date, commence_time_et, matchup, game_state, bookmaker_title, outcome_name, latest_h2h_price,
           home_score, away_score, odds_last_update
    FROM board
    WHERE (game_state = 'live' AND odds_last_update >= TIMESTAMPTZ '2026-03-01 03:00:00+00' - INTERVAL 6 HOUR)
       OR (game_state = 'final' AND game_date = DATE '2026-02-28')
) AS result
