"""Market-family marts: event dimension, market board and cross-book pricing.

All functions are pure DataFrame -> DataFrame.  Joins carry no broadcast
hints: the dimension sides (events, results) are small per slate but grow
with history, so the join strategy is left to Spark's size estimates and
adaptive execution, which broadcasts a side only once its measured size is
under the threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.pricing import implied_probability
from courtline.functions.timeutil import instant, local_date, local_wall_clock, on_slate, slate_bucket
from courtline.operators.signals import mean_of_rounded
from courtline.operators.snapshots import matchup_away_home
from courtline.settings import MarketSettings

OUTCOME_KEY = ["event_id", "market_key", "outcome_name"]


def event_dimension(market_events: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Events with local start time, local game date and an ``away vs home`` label."""
    return market_events.select(
        "event_id",
        "sport_key",
        "sport_title",
        "commence_time",
        local_wall_clock("commence_time", zone).alias("commence_time_et"),
        local_date("commence_time", zone).alias("game_date"),
        "home_team",
        "away_team",
        matchup_away_home().alias("matchup"),
    )


def game_state(settings: MarketSettings):
    """Per-row state: final, live (scored and a fresh price), pregame (on the slate), else historical.

    "Fresh" means the moneyline price is under ``live_hours + 1`` hours old,
    i.e. at most ``live_hours`` whole elapsed hours.
    """
    fresh_after = instant(settings.as_of_utc) - F.expr(f"INTERVAL {settings.live_hours + 1} HOURS")
    scored = F.col("home_score").isNotNull() | F.col("away_score").isNotNull()
    return (
        F.when(F.col("completed") == F.lit(True), F.lit("final"))
        .when(scored & (F.col("odds_last_update") > fresh_after), F.lit("live"))
        .when(on_slate("game_date", settings), F.lit("pregame"))
        .otherwise(F.lit("historical"))
    )


def market_board(
    events: DataFrame, results: DataFrame, latest: DataFrame, settings: MarketSettings
) -> DataFrame:
    """Per event, book and outcome with an h2h quote: latest moneyline price, latest score and state.

    ``events`` is the event dimension, ``results`` the game results and
    ``latest`` the latest quote per series (the newest h2h quote of an
    event, book and outcome is that series' latest quote).  Quotes of events
    missing from ``events`` drop out, as do events without any h2h quote.
    The state is decided per row, so one event can show two.
    """
    h2h = latest.filter(F.col("market_key") == "h2h").select(
        "event_id",
        "bookmaker_title",
        "outcome_name",
        F.col("price").alias("latest_h2h_price"),
        F.col("last_update").alias("odds_last_update"),
    )
    ev = events.select("event_id", "game_date", "commence_time_et", "home_team", "away_team", "matchup")
    res = results.select("event_id", "home_score", "away_score", "completed")
    board = ev.join(h2h, "event_id", "inner").join(res, "event_id", "left")
    return board.select(
        "event_id",
        "game_date",
        "commence_time_et",
        "home_team",
        "away_team",
        "matchup",
        game_state(settings).alias("game_state"),
        "home_score",
        "away_score",
        "bookmaker_title",
        "outcome_name",
        "latest_h2h_price",
        "odds_last_update",
    )


def live_game_metrics(board: DataFrame, settings: MarketSettings) -> DataFrame:
    """Live rows priced within the last ``live_hours`` hours, plus today's finished games."""
    cutoff = instant(settings.as_of_utc) - F.expr(f"INTERVAL {settings.live_hours} HOURS")
    keep = ((F.col("game_state") == "live") & (F.col("odds_last_update") >= cutoff)) | (
        (F.col("game_state") == "final") & (F.col("game_date") == F.lit(settings.today))
    )
    return board.filter(keep).select(
        "event_id",
        "game_date",
        "commence_time_et",
        "matchup",
        "game_state",
        "bookmaker_title",
        "outcome_name",
        "latest_h2h_price",
        "home_score",
        "away_score",
        "odds_last_update",
    )


def market_state_mix(board: DataFrame, settings: MarketSettings) -> DataFrame:
    """Distinct slate games per state; an event in two states counts in both."""
    return (
        board.filter(on_slate("game_date", settings) & F.col("game_state").isin("pregame", "live", "final"))
        .groupBy("game_state")
        .agg(F.countDistinct("event_id").alias("game_count"))
        .orderBy(F.col("game_count").desc(), F.col("game_state"))
    )


def slate_quotes(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Latest quotes whose (quote-row) game date is on the slate."""
    return latest.filter(on_slate("game_date", settings))


def best_price_by_outcome(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Best and worst latest price across books for each slate outcome.

    One grouped aggregate replaces two rankings and a self-join: the best row
    is the ``min`` of (price is NULL, -price, book) and the worst the ``min``
    of (price, book), NULL lowest in both, so price ties go to the
    alphabetically first book on either side.
    """
    rows = slate_quotes(latest, settings)
    best = F.min(
        F.struct(
            F.col("price").isNull().alias("no_price"),
            (-F.col("price")).alias("neg_price"),
            F.col("bookmaker_title").alias("book"),
            F.col("price").alias("price"),
            F.col("point").alias("point"),
            F.col("game_date").alias("game_date"),
            F.col("commence_time_et").alias("commence_time_et"),
            F.col("matchup").alias("matchup"),
        )
    )
    worst = F.min(F.struct(F.col("price").alias("price"), F.col("bookmaker_title").alias("book")))
    agg = rows.groupBy(*OUTCOME_KEY).agg(best.alias("b"), worst.alias("w"))
    keyed = F.col("event_id").isNotNull() & F.col("market_key").isNotNull() & F.col("outcome_name").isNotNull()
    worst_price = F.when(keyed, F.col("w.price"))
    best_price = F.col("b.price")
    gap_pp = F.round(F.abs(implied_probability(best_price) - implied_probability(worst_price)) * 100.0, 2)
    return agg.select(
        "event_id",
        F.col("b.game_date").alias("game_date"),
        F.col("b.commence_time_et").alias("commence_time_et"),
        F.col("b.matchup").alias("matchup"),
        slate_bucket(F.col("b.game_date"), settings).alias("slate_bucket"),
        "market_key",
        "outcome_name",
        F.col("b.book").alias("best_bookmaker"),
        best_price.alias("best_price"),
        F.col("b.point").alias("best_point"),
        F.when(keyed, F.col("w.book")).alias("worst_bookmaker"),
        worst_price.alias("worst_price"),
        (best_price - worst_price).alias("price_gap"),
        gap_pp.alias("implied_prob_gap_pp"),
    )


def price_gap_by_market(best: DataFrame) -> DataFrame:
    """Per market: outcomes priced, mean and largest (already rounded) probability gap."""
    return (
        best.groupBy("market_key")
        .agg(
            F.count(F.lit(1)).alias("priced_outcome_count"),
            mean_of_rounded("implied_prob_gap_pp", 2).alias("avg_gap_pp"),
            F.round(F.max("implied_prob_gap_pp"), 2).alias("max_gap_pp"),
        )
        .orderBy(F.col("avg_gap_pp").desc_nulls_last(), F.col("market_key").asc_nulls_first())
    )


def consensus_probability_by_outcome(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Cross-book consensus of implied probability for each slate outcome (margin not removed)."""
    priced = slate_quotes(latest, settings).filter(F.col("price").isNotNull() & (F.col("price") != 0))
    p = implied_probability("price")
    return priced.groupBy(*OUTCOME_KEY).agg(
        F.count(F.lit(1)).alias("book_count"),
        F.avg(p).alias("consensus_prob"),
        F.stddev_samp(p).alias("prob_stddev"),
        F.min(p).alias("min_prob"),
        F.max(p).alias("max_prob"),
    )


def cross_book_arbitrage(best: DataFrame) -> DataFrame:
    """Two-way moneyline markets whose best prices across books imply less than certainty.

    For an event with exactly two h2h outcomes priced (non-zero) at their best
    books, ``implied_sum`` adds the two implied probabilities; below one, a
    stake split across both books pays out more than it costs.
    """
    h2h = best.filter(F.col("market_key") == "h2h")
    side = F.struct(
        F.col("outcome_name").alias("outcome"),
        F.col("best_bookmaker").alias("book"),
        F.col("best_price").alias("price"),
        F.col("game_date").alias("game_date"),
        F.col("matchup").alias("matchup"),
    )
    valid = F.col("best_price").isNotNull() & (F.col("best_price") != 0)
    per_event = h2h.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(valid, 1).otherwise(0)).alias("n_valid"),
        F.min(side).alias("a"),
        F.max(side).alias("b"),
    )
    implied_sum = implied_probability(F.col("a.price")) + implied_probability(F.col("b.price"))
    return (
        per_event.filter((F.col("n") == 2) & (F.col("n_valid") == 2))
        .select(
            "event_id",
            F.col("a.game_date").alias("game_date"),
            F.col("a.matchup").alias("matchup"),
            F.col("a.outcome").alias("outcome_a"),
            F.col("a.book").alias("book_a"),
            F.col("a.price").alias("price_a"),
            F.col("b.outcome").alias("outcome_b"),
            F.col("b.book").alias("book_b"),
            F.col("b.price").alias("price_b"),
            implied_sum.alias("implied_sum"),
        )
        .filter(F.col("implied_sum") < 1)
        .withColumn("edge_pct", (F.lit(1.0) - F.col("implied_sum")) * 100.0)
    )


def book_margin_by_market(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Overround per book and market from latest two-way slate prices.

    A line is an (event, book, market) with exactly two rows, both priced
    and non-zero; its margin is the sum of the two implied probabilities
    less one.  Lines are aggregated first, then books, so each step
    shuffles only pre-aggregated rows.
    """
    rows = slate_quotes(latest, settings)
    valid = F.col("price").isNotNull() & (F.col("price") != 0)
    lines = (
        rows.filter(
            F.col("event_id").isNotNull() & F.col("bookmaker_title").isNotNull() & F.col("market_key").isNotNull()
        )
        .groupBy("event_id", "bookmaker_title", "market_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(valid, 1).otherwise(0)).alias("n_valid"),
            F.sum(implied_probability("price")).alias("prob_sum"),
        )
        .filter((F.col("n") == 2) & (F.col("n_valid") == 2))
        .withColumn("margin", F.col("prob_sum") - F.lit(1.0))
    )
    return lines.groupBy("bookmaker_title", "market_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("margin").alias("avg_margin"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
    )


def book_coverage_by_event(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Books quoting each slate event and market, and how fresh their newest price is."""
    rows = slate_quotes(latest, settings)
    # Newest row first (NULL time last), ties to the smallest book, then the
    # smallest outcome (a book's outcomes share one update time), NULL first.
    newest_row = F.min(
        F.struct(
            F.col("last_update").isNull().alias("no_time"),
            (-F.unix_micros("last_update")).alias("neg_time"),
            F.col("bookmaker_title").alias("book"),
            F.col("outcome_name").alias("outcome"),
            F.col("game_date").alias("game_date"),
            F.col("matchup").alias("matchup"),
        )
    )
    return rows.groupBy("event_id", "market_key").agg(
        newest_row.alias("n"),
        F.countDistinct("bookmaker_title").alias("books_quoting"),
        F.count(F.lit(1)).alias("outcome_rows"),
        F.max("last_update").alias("newest_update"),
        F.min("last_update").alias("oldest_update"),
    ).select(
        "event_id",
        "market_key",
        F.col("n.game_date").alias("game_date"),
        F.col("n.matchup").alias("matchup"),
        "books_quoting",
        "outcome_rows",
        "newest_update",
        "oldest_update",
    )


def quote_staleness_by_book(latest: DataFrame, settings: MarketSettings) -> DataFrame:
    """Per book and market on the slate: series quoted, how many have a stale latest price, and the share.

    A latest price is stale when it has no update time or is older than
    ``live_hours`` before ``as_of``; a book whose share climbs has stopped
    updating its lines.
    """
    cutoff = instant(settings.as_of_utc) - F.expr(f"INTERVAL {settings.live_hours} HOURS")
    stale = F.col("last_update").isNull() | (F.col("last_update") < cutoff)
    return slate_quotes(latest, settings).groupBy("bookmaker_title", "market_key").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum(stale.cast("bigint")).alias("stale_series"),
        F.round(F.sum(stale.cast("double")) / F.count(F.lit(1)), 4).alias("stale_share"),
        F.max("last_update").alias("newest_update"),
    )
