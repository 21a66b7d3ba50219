"""Declared schemas of every input and landed table, as Spark DDL.

Readers always pass one of these, so no type is ever inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> str:
    return ddl


# Landed market tables.
MARKET_EVENTS = _schema(
    "event_id string, sport_key string, sport_title string, commence_time timestamp, "
    "home_team string, away_team string, created_at timestamp"
)
QUOTES = _schema(
    "odds_record_id string, event_id string, sport_key string, commence_time timestamp, "
    "home_team string, away_team string, bookmaker_key string, bookmaker_title string, "
    "market_key string, outcome_name string, price double, point double, "
    "last_update timestamp, created_at timestamp"
)
SCORES = _schema(
    "score_record_id string, event_id string, sport_key string, sport_title string, "
    "commence_time timestamp, completed boolean, home_team string, away_team string, "
    "home_score bigint, away_score bigint, last_update timestamp, created_at timestamp"
)

# Polled feed responses, nested as the feed returned them.
ODDS_DOCUMENTS = _schema(
    "poll_id bigint, fetched_at timestamp, request string, id string, sport_key string, "
    "commence_time string, home_team string, away_team string, "
    "bookmakers array<struct<key: string, title: string, markets: array<struct<key: string, "
    "last_update: string, outcomes: array<struct<name: string, price: double, point: double>>>>>>"
)
EVENT_LISTINGS = _schema(
    "poll_id bigint, fetched_at timestamp, id string, sport_key string, sport_title string, "
    "commence_time string, home_team string, away_team string"
)
SCORE_DOCUMENTS = _schema(
    "poll_id bigint, fetched_at timestamp, id string, sport_key string, sport_title string, "
    "commence_time string, completed boolean, home_team string, away_team string, "
    "scores array<struct<name: string, score: string>>, last_update string"
)

# Wager family.
GAMES = _schema(
    "game_id string, game_date date, season string, home_team string, away_team string, "
    "game_status string, home_score bigint, away_score bigint, created_at timestamp"
)
SCHEDULE_PAGES = _schema(
    "page_id bigint, fetched_at timestamp, data array<struct<id: bigint, date: string, "
    "season: int, status: string, home_team: struct<full_name: string>, "
    "visitor_team: struct<full_name: string>, home_team_score: int, visitor_team_score: int>>"
)

# Columns of a message-bus source (one row per message).
MESSAGES = _schema(
    "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, "
    "key binary, value binary"
)

# Decoded stream tables, as landed by the ingest jobs.
BETS = _schema(
    "bet_id string, user_id string, game_id string, market_type string, selection string, "
    "stake decimal(18,2), odds double, bet_time timestamp, ingested_at timestamp"
)
ODDS_TICKS = _schema(
    "odds_event_id string, game_id string, sportsbook string, market_type string, "
    "home_odds double, away_odds double, spread double, total_points double, "
    "event_time timestamp, ingested_at timestamp"
)
GAME_TICKS = _schema(
    "game_event_id string, game_id string, game_status string, home_score bigint, "
    "away_score bigint, event_time timestamp, ingested_at timestamp"
)

TABLE_SCHEMAS: dict[str, str] = {
    "market_events": MARKET_EVENTS,
    "quotes": QUOTES,
    "scores": SCORES,
    "odds_documents": ODDS_DOCUMENTS,
    "event_listings": EVENT_LISTINGS,
    "score_documents": SCORE_DOCUMENTS,
    "games": GAMES,
    "schedule_pages": SCHEDULE_PAGES,
    "bet_messages": MESSAGES,
    "odds_tick_messages": MESSAGES,
    "game_tick_messages": MESSAGES,
    "bets": BETS,
    "odds_ticks": ODDS_TICKS,
    "game_ticks": GAME_TICKS,
}


def table_schema(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a ``StructType`` (needs an active session)."""
    return T.StructType.fromDDL(TABLE_SCHEMAS[name])
