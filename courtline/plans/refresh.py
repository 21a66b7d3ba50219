"""Market refresh: fold new polls into the landed tables, then renew the marts.

One refresh cycle:

1. fold event listings, odds polls and score polls into new versions of the
   events, quotes and scores tables (upserts write whole new versions; the
   quote fold appends only unseen snapshots to a day-partitioned history);
2. fold the new snapshots into the kept newest/oldest quote per series
   (only the new rows are ranked; history is not re-read), then build every
   mart at ``as_of`` from that ranking, with the shared rankings persisted
   once and reused by all marts;
3. replace each mart in the analytics store (all-or-nothing per table).

The live refresh renews the slate marts and reports and, unlike the fixed
model lists of a scheduler, also the histories and rankings they depend on,
so no mart is built from stale history.  The manual refresh adds platform
KPIs and the CLV summaries.  ``start_live_refresh`` runs the cycle from a
stream of odds polls with a one-minute processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.timeutil import utc_date
from courtline.operators import evaluation as ev
from courtline.operators import markets as mk
from courtline.operators import signals as sg
from courtline.operators import snapshots as sn
from courtline.plans import reports
from courtline.plans.landing import (
    STORED_QUOTES,
    fold_event_listings,
    fold_score_polls,
    new_quote_rows,
    write_quote_history,
)
from courtline.plans.market import MarketBuild
from courtline.plans.parts import PartLog
from courtline.plans.store import read_store_table, replace_table
from courtline.settings import MarketSettings
from courtline.sources import feeds
from courtline.sources.schemas import TABLE_SCHEMAS


def fold_polls(
    market_events: DataFrame,
    quotes: DataFrame,
    scores: DataFrame,
    event_listings: DataFrame,
    odds_documents: DataFrame,
    score_documents: DataFrame,
) -> dict[str, DataFrame]:
    """New versions of the three landed market tables after one set of polls."""
    return {
        "market_events": fold_event_listings(market_events, event_listings),
        "quotes": quotes.unionByName(new_quote_rows(quotes, odds_documents, event_listings)),
        "scores": fold_score_polls(scores, score_documents),
    }


QUOTE_HISTORY = "quote_history"
SERIES_RANKS = "series_ranks"


def quote_parts(spark: SparkSession, store: str) -> PartLog:
    """The store's quote history and its newest and oldest quote per series, which grow together."""
    return PartLog(spark, os.path.join(store, "quote_parts"))


def read_quote_history(spark: SparkSession, store: str) -> DataFrame:
    """All landed quotes of the store."""
    return quote_parts(spark, store).read(QUOTE_HISTORY, STORED_QUOTES).select(*feeds.QUOTE_COLUMNS)


def read_series_ranks(spark: SparkSession, store: str) -> DataFrame:
    """The current newest and oldest quote per series, merged from all parts."""
    schema = sn.series_ranks(spark.createDataFrame([], TABLE_SCHEMAS["quotes"])).schema
    return sn.merge_series_ranks(quote_parts(spark, store).read(SERIES_RANKS, schema))


def append_quote_polls(
    spark: SparkSession, store: str, seed_quotes: DataFrame, event_listings: DataFrame, odds_documents: DataFrame
) -> None:
    """Append the polls' unseen snapshots to the store's quote history.

    The first cycle stores and ranks ``seed_quotes`` as part 0; each cycle then
    adds one part with its new snapshots and their ranking, so that history is
    never ranked again.  A part counts only once it is complete: a stopped
    cycle leaves nothing behind that readers see, and a repeated one finds its
    snapshots in history and adds an empty part.  Small parts are merged from time to
    time, so that what a cycle reads doesn't grow with the number of cycles.
    """
    parts = quote_parts(spark, store)

    def add(number: int, quotes: DataFrame) -> None:
        parts.add(
            number,
            {
                QUOTE_HISTORY: lambda path: write_quote_history(quotes, path),
                SERIES_RANKS: sn.series_ranks(quotes).write.parquet,
            },
        )

    if not parts.committed():
        add(0, seed_quotes)
    history = parts.read(QUOTE_HISTORY, STORED_QUOTES)
    added = new_quote_rows(history, odds_documents, event_listings, quote_day=F.col("update_day")).persist()
    add(max(parts.committed()) + 1, added)
    added.unpersist()
    ranked = sn.series_ranks(seed_quotes).schema
    parts.merge(
        {
            QUOTE_HISTORY: lambda names, path: write_quote_history(parts.rows(QUOTE_HISTORY, STORED_QUOTES, names).select(*feeds.QUOTE_COLUMNS), path),
            SERIES_RANKS: lambda names, path: sn.merge_series_ranks(parts.rows(SERIES_RANKS, ranked, names)).write.parquet(path),
        }
    )


def live_marts(build: MarketBuild) -> dict[str, DataFrame]:
    """The marts and reports the live refresh renews."""
    return {
        "event_dimension": build.event_dimension,
        "score_history": build.scores.drop("created_at").withColumn("update_day", utc_date("last_update")),
        "latest_quotes": build.latest_quotes,
        "closing_quotes": build.closing_quotes,
        "game_results": build.game_results,
        "market_board": build.market_board,
        "best_price_by_outcome": build.best_price_by_outcome,
        "price_gap_by_market": mk.price_gap_by_market(build.best_price_by_outcome),
        "market_state_mix": build.market_state_mix,
        "live_game_metrics": build.live_game_metrics,
        "bet_suggestions": build.bet_suggestions,
        "suggestion_board": build.suggestion_board,
        "bookmaker_opportunities": sg.bookmaker_opportunities(build.suggestion_board),
        "signals_by_confidence": sg.signals_by_confidence(build.suggestion_board),
        "bet_evaluation": build.bet_evaluation,
        "clv_kpis": ev.clv_kpis(build.bet_evaluation),
        "clv_trend": ev.clv_trend(build.bet_evaluation),
        "clv_by_tier_and_market": build.clv_by_tier_and_market,
        "top_price_gaps": reports.top_price_gaps(build.best_price_by_outcome),
        "top_suggestions": reports.top_suggestions(build.suggestion_board),
        "top_live_games": reports.top_live_games(build.live_game_metrics),
        "top_bookmakers": reports.top_bookmakers(sg.bookmaker_opportunities(build.suggestion_board)),
        "top_clv_segments": reports.top_clv_segments(build.clv_by_tier_and_market),
    }


def manual_marts(build: MarketBuild) -> dict[str, DataFrame]:
    """Live marts plus platform KPIs, CLV summaries and the research board."""
    marts = live_marts(build)
    marts.update(
        {
            "platform_kpis": build.platform_kpis,
            "kpi_report": reports.kpi_report(build.platform_kpis),
            "suggestion_performance": ev.suggestion_performance(build.bet_evaluation),
            "clv_by_bookmaker": ev.clv_by_bookmaker(build.bet_evaluation),
            "research_signals": build.research_signals,
            "research_board": sg.research_board(build.research_signals),
        }
    )
    return marts


def refresh_cycle(
    spark: SparkSession,
    store: str,
    tables: dict[str, DataFrame],
    polls: dict[str, DataFrame],
    as_of: dt.datetime,
    manual: bool = False,
    parallel_writes: int = 8,
) -> DataFrame:
    """Fold ``polls`` into ``tables``, rebuild the marts at ``as_of`` and publish all to ``store``.

    Returns one row per published table: its name, rows written and version folder.
    """
    folded = {
        "market_events": fold_event_listings(tables["market_events"], polls["event_listings"]),
        "scores": fold_score_polls(tables["scores"], polls["score_documents"]),
    }
    published = []
    for name, df in folded.items():
        folder = replace_table(spark, df, store, name)
        published.append((name, folder))
    landed = {name: read_store_table(spark, store, name, TABLE_SCHEMAS[name]) for name in folded}
    # Quotes are insert-if-absent: append the new snapshots to the history,
    # which doubles as the quote-history mart, instead of copying the table.
    append_quote_polls(spark, store, tables["quotes"], polls["event_listings"], polls["odds_documents"])
    landed["quotes"] = read_quote_history(spark, store)
    build = MarketBuild(
        landed["quotes"],
        landed["market_events"],
        landed["scores"],
        MarketSettings.at(as_of),
        series=read_series_ranks(spark, store),
    )
    build.persist_shared()
    marts = manual_marts(build) if manual else live_marts(build)
    # Marts are independent Spark jobs over the same cached rankings; submitting
    # them from several threads lets the scheduler overlap their stages.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        folders = list(pool.map(lambda item: replace_table(spark, item[1], store, item[0]), marts.items()))
    published.extend(zip(marts, folders))
    build.unpersist_shared()
    written = [(name, folder, spark.read.parquet(folder)) for name, folder in published]
    written.append((QUOTE_HISTORY, quote_parts(spark, store).base, landed["quotes"]))
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(folder).alias("version")
        )
        for name, folder, df in written
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def start_live_refresh(
    spark: SparkSession,
    store: str,
    tables_root: str,
    polls_root: str,
    checkpoint: str,
    as_of_of_batch=None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Run ``refresh_cycle`` every minute for each new batch of odds polls under ``polls_root``.

    Listing and score polls of the same ``poll_id`` are read from their own
    folders under ``polls_root``; each poll's odds documents must arrive in
    one file.  The landed tables are read from the store once published
    there, else from ``tables_root``.  ``as_of_of_batch`` maps a batch to its
    reporting instant (default: the batch's newest ``fetched_at``).
    ``trigger`` defaults to a one-minute processing-time trigger.
    """
    from courtline.sources.tables import read_table
    from courtline.streaming.quotes import odds_poll_stream

    def current(name: str) -> DataFrame:
        try:
            return read_store_table(spark, store, name, TABLE_SCHEMAS[name])
        except FileNotFoundError:
            return read_table(spark, tables_root, name)

    def cycle(odds: DataFrame, batch_id: int) -> None:
        odds = odds.persist()
        polls_ids = odds.select("poll_id").distinct()
        listings = read_table(spark, polls_root, "event_listings").join(polls_ids, "poll_id", "left_semi")
        score_docs = read_table(spark, polls_root, "score_documents").join(polls_ids, "poll_id", "left_semi")
        newest = odds.agg(F.max("fetched_at")).first()[0]
        if newest is None:
            odds.unpersist()
            return
        as_of = as_of_of_batch(batch_id) if as_of_of_batch else dt.datetime.fromtimestamp(newest.timestamp(), dt.timezone.utc)
        refresh_cycle(
            spark,
            store,
            {n: current(n) for n in ("market_events", "quotes", "scores")},
            {"event_listings": listings, "odds_documents": odds, "score_documents": score_docs},
            as_of,
        ).collect()
        odds.unpersist()

    return (
        odds_poll_stream(spark, os.path.join(polls_root, "odds_documents.parquet"), max_files_per_trigger)
        .writeStream.foreachBatch(cycle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )
