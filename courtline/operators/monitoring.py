"""Feed monitoring: volume, landing lag, freshness and data-quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.timeutil import iso_instant, utc_date

MICROS = 1_000_000


def _lag_micros(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def daily_quote_volume(quotes: DataFrame) -> DataFrame:
    """Snapshots per UTC day and book: rows, distinct events, late landings and the largest lag.

    A row is late when it landed more than an hour after its ``last_update``.
    """
    lag = _lag_micros("created_at", "last_update")
    return quotes.groupBy(utc_date("last_update").alias("snapshot_date"), "bookmaker_key").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.countDistinct("event_id").alias("events"),
        F.sum(F.when(lag > 3600 * MICROS, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(lag).alias("_max_lag"),
    ).select(
        "snapshot_date",
        "bookmaker_key",
        "snapshot_rows",
        "events",
        "late_rows",
        _whole_seconds(F.col("_max_lag")).alias("max_landing_lag_seconds"),
    )


def _whole_seconds(micros: Column) -> Column:
    """Micro-seconds to whole seconds, truncated toward zero."""
    return (F.when(micros >= 0, F.floor(micros / MICROS)).otherwise(-F.floor(-micros / MICROS))).cast("bigint")


# Time column that tells how fresh each source table is.
FRESHNESS_COLUMNS: Mapping[str, str] = {
    "quotes": "last_update",
    "scores": "last_update",
    "market_events": "created_at",
    "games": "created_at",
    "odds_documents": "fetched_at",
    "event_listings": "fetched_at",
    "score_documents": "fetched_at",
    "schedule_pages": "fetched_at",
    "bet_messages": "timestamp",
    "odds_tick_messages": "timestamp",
    "game_tick_messages": "timestamp",
}


def feed_freshness(tables: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Per source table: rows, newest observation and its age in whole seconds at ``as_of``.

    One single-row global aggregate per table, unioned; each reads only its
    time column.
    """
    as_of_micros = int(as_of.timestamp()) * MICROS + as_of.microsecond
    parts = []
    for name, df in tables.items():
        col = FRESHNESS_COLUMNS[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.max(col).alias("newest_time")).select(
                F.lit(name).alias("source"), "row_count", "newest_time"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.lit(as_of_micros) - F.unix_micros("newest_time")
    return out.withColumn("age_seconds", _whole_seconds(age))


def rescheduled_events(market_events: DataFrame, quotes: DataFrame, event_listings: DataFrame) -> DataFrame:
    """Events with two or more distinct start times across events, quotes and listings.

    Quote rows are reduced to distinct (event, start) pairs map-side before
    the union, so the large table contributes few rows to the shuffle.
    """
    listed = event_listings.filter(F.col("id").isNotNull() & (F.trim(F.col("id")) != "")).select(
        F.col("id").alias("event_id"),
        iso_instant("commence_time").alias("start"),
        "fetched_at",
        "poll_id",
    )
    starts = (
        market_events.select("event_id", F.col("commence_time").alias("start"))
        .unionByName(quotes.select("event_id", F.col("commence_time").alias("start")).distinct())
        .unionByName(listed.select("event_id", "start"))
        .filter(F.col("start").isNotNull() & F.col("event_id").isNotNull())
    )
    spread = (
        starts.groupBy("event_id")
        .agg(
            F.countDistinct("start").alias("distinct_start_times"),
            F.min("start").alias("earliest_start"),
            F.max("start").alias("latest_start"),
        )
        .filter(F.col("distinct_start_times") >= 2)
    )
    newest_listing = (
        listed.filter(F.col("start").isNotNull())
        .groupBy("event_id")
        .agg(F.max(F.struct("fetched_at", "poll_id", "start")).alias("n"))
        .select("event_id", F.col("n.start").alias("listing_start"))
    )
    event_start = market_events.select("event_id", F.col("commence_time").alias("event_start"))
    return (
        spread.join(newest_listing, "event_id", "left")
        .join(event_start, "event_id", "left")
        .select(
            "event_id",
            "distinct_start_times",
            "earliest_start",
            "latest_start",
            F.coalesce("listing_start", "event_start").alias("current_start"),
        )
    )


def team_spelling_conflicts(quotes: DataFrame, market_events: DataFrame) -> DataFrame:
    """Quote team names that differ byte-for-byte from the event's, per event, side and spelling."""
    spellings = quotes.groupBy("event_id", "home_team", "away_team").agg(F.count(F.lit(1)).alias("n"))
    ev = market_events.select(
        "event_id", F.col("home_team").alias("ev_home"), F.col("away_team").alias("ev_away")
    )
    joined = spellings.join(ev, "event_id", "inner")
    sides = []
    for side, quoted, named in (("home", "home_team", "ev_home"), ("away", "away_team", "ev_away")):
        sides.append(
            joined.filter(F.col(quoted).isNotNull() & F.col(named).isNotNull() & (F.col(quoted) != F.col(named)))
            .select(
                "event_id",
                F.lit(side).alias("side"),
                F.col(quoted).alias("quoted_name"),
                F.col(named).alias("event_name"),
                "n",
            )
        )
    return (
        sides[0]
        .unionByName(sides[1])
        .groupBy("event_id", "side", "quoted_name", "event_name")
        .agg(F.sum("n").cast("bigint").alias("row_count"))
    )
