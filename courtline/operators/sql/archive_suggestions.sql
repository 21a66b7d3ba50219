-- Suggestions at 2026-03-01T03:00:00Z with their as_of.
-- Instants are returned as zone-less UTC timestamps.
SELECT * REPLACE (timezone('UTC', as_of) AS as_of, timezone('UTC', last_update) AS last_update)
FROM (
    WITH latest AS (
        SELECT event_id,
               CAST(timezone('America/New_York', commence_time) AS DATE) AS game_date,
               timezone('America/New_York', commence_time) AS commence_time_et,
               away_team || ' vs ' || home_team AS matchup,
               home_team, away_team, bookmaker_title, market_key, outcome_name, price, point, last_update
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY event_id, bookmaker_title, market_key, outcome_name
                       ORDER BY last_update DESC NULLS LAST, odds_record_id DESC) AS rn
            FROM quotes
        ) WHERE rn = 1
    ),
    slate AS (
        SELECT * FROM latest WHERE game_date BETWEEN DATE '2026-02-28' AND DATE '2026-03-01'
    ),
    res AS (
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
    ),
    scored AS (
        SELECT l.event_id, l.game_date, l.commence_time_et, l.matchup, s.game_state, l.bookmaker_title,
               l.market_key, l.outcome_name, l.price, l.point, l.last_update,
               (CASE WHEN l.price < 0 THEN abs(l.price) / (abs(l.price) + 100.0) WHEN l.price IS NOT NULL THEN 100.0 / (l.price + 100.0) END) AS implied_probability
        FROM slate l
        JOIN (SELECT DISTINCT event_id, matchup, game_state FROM board WHERE game_state IN ('pregame', 'live')) s
          ON s.event_id = l.event_id AND s.matchup = l.matchup
    ),
    modeled AS (
        SELECT *, implied_probability + CASE
                   WHEN market_key = 'h2h' AND price >= 200 THEN 0.035
                   WHEN market_key = 'h2h' AND price >= 120 AND price <= 199 THEN 0.025
                   WHEN market_key = 'spreads' THEN 0.015
                   WHEN market_key = 'totals' THEN 0.010
                   ELSE 0.005 END::DOUBLE AS estimated_fair_probability
        FROM scored
    ),
    valued AS (
        SELECT *, estimated_fair_probability - implied_probability AS edge,
               estimated_fair_probability * (CASE WHEN price > 0 THEN price / 100.0 WHEN price < 0 THEN 100.0 / abs(price) END)
                 - (1.0 - estimated_fair_probability) AS expected_value
        FROM modeled
    ),
    sugg AS (
        SELECT event_id, game_date, commence_time_et, matchup, game_state, bookmaker_title, market_key, outcome_name,
               price, point, last_update, implied_probability, estimated_fair_probability, edge, expected_value,
               CASE WHEN edge >= 0.03 AND expected_value > 0.05 THEN 'high'
                    WHEN edge >= 0.015 AND expected_value > 0.01 THEN 'medium' ELSE 'low' END AS confidence_tier,
               CASE WHEN market_key = 'h2h' AND edge >= 0.03 THEN 'Rule h2h: edge of 0.03 or more'
                    WHEN market_key = 'spreads' AND edge >= 0.015 THEN 'Rule spreads: edge of 0.015 or more'
                    WHEN market_key = 'totals' AND edge >= 0.01 THEN 'Rule totals: edge of 0.01 or more'
                    ELSE 'No rule met: edge below the threshold of its market' END AS rationale
        FROM valued
        WHERE expected_value > 0
    )
    SELECT TIMESTAMPTZ '2026-03-01 03:00:00+00' AS as_of, event_id, game_date, commence_time_et, matchup, game_state, bookmaker_title, market_key, outcome_name,
           price, point, last_update, implied_probability, estimated_fair_probability, edge, expected_value, confidence_tier, rationale, rationale FROM sugg
) AS result
