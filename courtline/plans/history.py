"""Suggestion archive, back-test and store copies.

The archive keeps one set of suggestions per ``as_of``: it is partitioned by
the ``as_of`` instant and written with dynamic partition overwrite, so
rewriting an ``as_of`` replaces exactly its own folder and leaves the others.

The back-test replays the suggestion rules at several past cut-offs using
only the history known then, and grades every replayed suggestion against
the full-history closing line and result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from courtline.functions.timeutil import instant
from courtline.operators import evaluation as ev
from courtline.operators import snapshots as sn
from courtline.operators.signals import SUGGESTION_COLUMNS
from courtline.plans.market import MarketBuild
from courtline.plans.storage import fresh_path
from courtline.settings import MarketSettings, parse_instant

ARCHIVE_KEY = "as_of_key"


def archive_suggestions(suggestions: DataFrame, as_of: dt.datetime, path: str) -> None:
    """Save one refresh's suggestions under ``path``, replacing any earlier set for the same ``as_of``."""
    moment = parse_instant(as_of)
    rows = suggestions.select(instant(moment).alias("as_of"), *SUGGESTION_COLUMNS).withColumn(
        ARCHIVE_KEY, F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    )
    (
        rows.repartitionByRange(ARCHIVE_KEY, "event_id", "bookmaker_title", "market_key", "outcome_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ARCHIVE_KEY)
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("as_of", *SUGGESTION_COLUMNS)


def backtest_cutoffs(last: dt.datetime, days: int = 7) -> list[dt.datetime]:
    """Daily cut-offs ending at ``last`` (oldest first)."""
    end = parse_instant(last)
    return [end - dt.timedelta(days=days - 1 - i) for i in range(days)]


def known_at(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Snapshots already observed at ``cutoff``: non-null ``last_update`` no later than it."""
    return df.filter(F.col("last_update").isNotNull() & (F.col("last_update") <= instant(cutoff)))


def backtest_suggestions(
    quotes: DataFrame,
    market_events: DataFrame,
    scores: DataFrame,
    cutoffs: Sequence[dt.datetime],
    settings: MarketSettings | None = None,
) -> DataFrame:
    """Per cut-off and tier: replayed suggestions graded on results and closing lines.

    One pass over the quote history ranks every series at all cut-offs and at its close.
    The ranking is written below the shared folder, a partition for each cut-off.  A replay
    can only show its active events, so their few series are picked out of it once, and the
    replay reads these alone.  Each replay is a job of its own, since Spark's driver would
    need much more memory to plan them as one.  Their suggestions are graded together.
    """
    spark, cutoffs = quotes.sparkSession, sorted(map(parse_instant, cutoffs))
    of = lambda table, k: table.where(F.col("cutoff_no") == k).drop("cutoff_no")

    def replay(k: int, **ranks: DataFrame) -> MarketBuild:
        at = MarketSettings.at(cutoffs[k]) if settings is None else replace(settings, as_of=cutoffs[k])
        return MarketBuild(known_at(quotes, cutoffs[k]), market_events, known_at(scores, cutoffs[k]), at, **ranks)

    def of_each(name: str, part: Callable[[int], DataFrame]) -> DataFrame:
        """Write a table part by part, one for each cut-off."""
        path, parts = fresh_path(spark, name), [part(k) for k in range(len(cutoffs))]
        for k, rows in enumerate(parts):
            rows.write.parquet(os.path.join(path, f"cutoff_no={k}"))
        return spark.read.schema(StructType([*parts[0].schema, StructField("cutoff_no", IntegerType())])).parquet(path)

    path, ranks = fresh_path(spark, "backtest-ranks"), sn.series_ranks_at(quotes, cutoffs)
    ranks.write.partitionBy("cutoff_no").parquet(path)
    ranks = spark.read.schema(ranks.schema).parquet(path)
    active = of_each("backtest-active", lambda k: replay(k, series=of(ranks, k)).active_series)
    suggestions = of_each("backtest-suggestions", lambda k: replay(k, active_series=of(active, k)).bet_suggestions)
    graded = ev.bet_evaluation(
        suggestions,
        # The opening line is that of the history known then.
        sn.opening_from_ranks(active, ["cutoff_no", *sn.SERIES_KEY]),
        sn.closing_from_ranks(of(ranks, len(cutoffs))),
        sn.game_results(scores),
        moment=["cutoff_no"],
    )
    allrows = graded.withColumn("cutoff", F.array(*map(instant, cutoffs))[F.col("cutoff_no")])
    wins = F.sum(F.when(F.col("bet_result") == "win", 1).otherwise(0)).cast("bigint")
    losses = F.sum(F.when(F.col("bet_result") == "loss", 1).otherwise(0)).cast("bigint")
    beat = F.sum(F.when(F.col("clv_result") == "beat_close", 1).otherwise(0)).cast("bigint")
    n = F.count(F.lit(1))
    return allrows.groupBy("cutoff", "confidence_tier").agg(
        n.alias("suggestion_count"),
        wins.alias("win_count"),
        losses.alias("loss_count"),
        F.round(F.try_divide(wins.cast("double"), F.nullif(wins + losses, F.lit(0)).cast("double")), 4).alias("win_pct"),
        beat.alias("beat_close_count"),
        F.round(F.try_divide(beat.cast("double"), n.cast("double")), 4).alias("beat_close_pct"),
    )
