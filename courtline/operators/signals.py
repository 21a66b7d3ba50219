"""Rule-based value signals and the research board.

The "model" is a constant probability uplift per market and price band
(``Uplifts``).  Edge and expected value are computed in double, in the
published order (``edge = (p + d) - p``, not ``d``), because tier thresholds
sit exactly on the uplifts and double rounding decides some of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.pricing import (
    confidence_tier,
    fair_uplift,
    implied_probability,
    payout_multiple,
    rationale,
)
from courtline.functions.timeutil import on_slate
from courtline.settings import MarketSettings

SUGGESTION_COLUMNS = [
    "event_id",
    "game_date",
    "commence_time_et",
    "matchup",
    "game_state",
    "bookmaker_title",
    "market_key",
    "outcome_name",
    "price",
    "point",
    "last_update",
    "implied_probability",
    "estimated_fair_probability",
    "edge",
    "expected_value",
    "confidence_tier",
    "rationale",
]


def score_prices(df: DataFrame, settings: MarketSettings) -> DataFrame:
    """Add implied and fair probability, edge, expected value, tier and rationale to priced rows."""
    p = implied_probability("price")
    scored = df.withColumn("implied_probability", p).withColumn(
        "estimated_fair_probability",
        F.col("implied_probability") + fair_uplift("market_key", "price", settings.uplifts),
    )
    f = F.col("estimated_fair_probability")
    scored = scored.withColumn("edge", f - F.col("implied_probability")).withColumn(
        "expected_value", f * payout_multiple("price") - (F.lit(1.0) - f)
    )
    return scored.withColumn(
        "confidence_tier", confidence_tier("edge", "expected_value", settings.tiers)
    ).withColumn("rationale", rationale("market_key", "edge"))


def bet_suggestions(latest: DataFrame, board: DataFrame, settings: MarketSettings) -> DataFrame:
    """Latest slate quotes of pregame or live games with positive expected value.

    Quotes meet the board's distinct (event, matchup, state) on event and
    matchup; an event shown in two states yields two rows per quote.  The
    board side is reduced to its distinct states first, so the join input
    is one row per event and state.
    """
    states = (
        board.filter(F.col("game_state").isin("pregame", "live"))
        .select("event_id", "matchup", "game_state")
        .distinct()
    )
    quotes = latest.filter(on_slate("game_date", settings)).drop("home_team", "away_team")
    joined = quotes.join(states, ["event_id", "matchup"], "inner")
    return (
        score_prices(joined, settings)
        .filter(F.col("expected_value") > 0)
        .select(*SUGGESTION_COLUMNS)
    )


def suggestion_board(suggestions: DataFrame) -> DataFrame:
    """High and medium confidence suggestions, probabilities and value rounded to 4 places."""
    return suggestions.filter(F.col("confidence_tier").isin("high", "medium")).select(
        "event_id",
        "game_date",
        "commence_time_et",
        "matchup",
        "game_state",
        "bookmaker_title",
        "market_key",
        "outcome_name",
        "price",
        "point",
        F.round("implied_probability", 4).alias("implied_probability"),
        F.round("estimated_fair_probability", 4).alias("estimated_fair_probability"),
        F.round("edge", 4).alias("edge"),
        F.round("expected_value", 4).alias("expected_value"),
        "confidence_tier",
        "rationale",
        "last_update",
    )


def mean_of_rounded(col: str, places: int):
    """Mean of values already rounded to ``places``, rounded half-up to ``places``.

    The values are averaged as decimals, so the mean is exact and a mean that
    ends in exactly 5 at the next place rounds up whatever the summation order.
    """
    return F.round(F.avg(F.col(col).cast(f"decimal(38,{places})")), places).cast("double")


def bookmaker_opportunities(board: DataFrame) -> DataFrame:
    """Per book: distinct opportunities on the board and mean (rounded) value and edge."""
    return (
        board.groupBy("bookmaker_title")
        .agg(
            F.countDistinct("event_id", "market_key", "outcome_name").alias("opportunity_count"),
            mean_of_rounded("expected_value", 4).alias("avg_expected_value"),
            mean_of_rounded("edge", 4).alias("avg_edge"),
        )
        .orderBy(
            F.col("opportunity_count").desc(),
            F.col("avg_expected_value").desc(),
            F.col("bookmaker_title").asc_nulls_first(),
        )
    )


def signals_by_confidence(board: DataFrame) -> DataFrame:
    """Distinct (event, outcome) signals per tier and market, across books."""
    tier_rank = F.when(F.col("confidence_tier") == "high", 1).when(F.col("confidence_tier") == "medium", 2).when(
        F.col("confidence_tier") == "low", 3
    ).otherwise(4)
    return (
        board.groupBy("confidence_tier", "market_key")
        .agg(F.countDistinct("event_id", "outcome_name").alias("signal_count"))
        .orderBy(tier_rank, F.col("market_key").asc_nulls_first())
    )


RESEARCH_UNDERDOG = "Plus-money underdog priced with a strong estimated edge"
RESEARCH_FAVORITE = "Heavy favourite with a strong estimated edge"
RESEARCH_SOME_VALUE = "Some estimated value; compare books before acting"
RESEARCH_NO_SIGNAL = "No clear pricing signal"


def research_signals(events: DataFrame, board: DataFrame, results: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row per event and board state with price extremes, result, suggestion stats and labels.

    Every event is kept: one without board rows gets a single row with NULL
    market columns.  Board and suggestions are aggregated before they are
    joined, so each join input is at most one row per event (and state).
    """
    per_state = board.groupBy("event_id", "game_state").agg(
        F.min("latest_h2h_price").alias("best_favorite_price"),
        F.max("latest_h2h_price").alias("best_underdog_price"),
        F.count(F.lit(1)).alias("bookmaker_outcome_rows"),
    )
    per_event = suggestions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("positive_suggestion_count"),
        F.max("expected_value").alias("best_expected_value"),
        F.max("edge").alias("best_edge"),
    )
    res = results.select("event_id", "home_team", "away_team", "home_score", "away_score", "completed", "winning_team")
    ev = events.select("event_id", "game_date", "commence_time", "matchup")
    rows = ev.join(per_state, "event_id", "left").join(res, "event_id", "left").join(per_event, "event_id", "left")
    hi, lo = F.col("best_underdog_price"), F.col("best_favorite_price")
    e = F.coalesce(F.col("best_edge"), F.lit(0.0))
    shape = (
        F.when(hi >= 300, "high_upside_underdog")
        .when((hi >= 150) & (hi <= 299), "moderate_underdog")
        .when(lo <= -250, "heavy_favorite")
        .otherwise("balanced_market")
    )
    pricing = F.when(e >= 0.03, "strong_edge").when(e >= 0.015, "moderate_edge").otherwise("weak_edge")
    state = F.col("game_state")
    context = (
        F.when((state == "live") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
               "live_game_with_score_context")
        .when(state == "pregame", "pregame_market_only")
        .when(state == "final", "completed_game_review")
        .otherwise("limited_context")
    )
    summary = (
        F.when((e >= 0.03) & (hi >= 200), RESEARCH_UNDERDOG)
        .when((e >= 0.03) & (lo <= -250), RESEARCH_FAVORITE)
        .when(e >= 0.015, RESEARCH_SOME_VALUE)
        .otherwise(RESEARCH_NO_SIGNAL)
    )
    return rows.select(
        "event_id",
        "game_date",
        "commence_time",
        "matchup",
        "game_state",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "completed",
        "winning_team",
        "best_favorite_price",
        "best_underdog_price",
        "bookmaker_outcome_rows",
        F.coalesce(F.col("positive_suggestion_count"), F.lit(0).cast("bigint")).alias("positive_suggestion_count"),
        "best_expected_value",
        "best_edge",
        shape.alias("market_shape_signal"),
        pricing.alias("pricing_signal"),
        context.alias("context_signal"),
        summary.alias("research_summary"),
    )


def research_board(signals: DataFrame) -> DataFrame:
    """Every event-state row with labels and best value, strongest first."""
    return signals.select(
        "event_id",
        "game_date",
        "commence_time",
        "matchup",
        "game_state",
        "home_score",
        "away_score",
        "market_shape_signal",
        "pricing_signal",
        "context_signal",
        "positive_suggestion_count",
        F.round("best_expected_value", 4).alias("best_expected_value"),
        F.round("best_edge", 4).alias("best_edge"),
        "research_summary",
    ).orderBy(
        F.col("best_expected_value").desc_nulls_last(),
        F.col("best_edge").desc_nulls_last(),
        F.col("game_date").asc_nulls_first(),
        F.col("event_id").asc_nulls_first(),
        F.col("game_state").asc_nulls_first(),
    )
