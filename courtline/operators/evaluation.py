"""Closing-line evaluation of suggestions and the summaries built on it.

Suggestions are an argument, not recomputed here, so saved suggestions can
be graded later against newer results and closing lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.timeutil import on_slate
from courtline.operators.snapshots import SERIES_KEY
from courtline.settings import MarketSettings

EVALUATION_COLUMNS = [
    "event_id",
    "game_date",
    "commence_time_et",
    "matchup",
    "game_state",
    "bookmaker_title",
    "market_key",
    "outcome_name",
    "suggested_price",
    "suggested_point",
    "implied_probability",
    "estimated_fair_probability",
    "edge",
    "expected_value",
    "confidence_tier",
    "rationale",
    "closing_price_proxy",
    "closing_point_proxy",
    "clv_result",
    "clv_win_flag",
    "home_score",
    "away_score",
    "completed",
    "winning_team",
    "bet_result",
]


def bet_evaluation(
    suggestions: DataFrame, opening: DataFrame, closing: DataFrame, results: DataFrame, moment: Sequence[str] = ()
) -> DataFrame:
    """Grade each suggestion: entry versus closing price, CLV outcome, and moneyline win or loss.

    The entry price is the series' opening quote, falling back to the
    suggestion's own price (price and point fall back separately).  Series
    keys are compared with ``=``, so a NULL key part matches nothing.

    Suggestions of several moments can be graded at once: ``moment`` names the columns that
    tell these apart in ``suggestions`` and ``opening``, and the result has them too.
    """
    s = suggestions.alias("s")
    o = opening.alias("o")
    c = closing.alias("c")
    r = results.select("event_id", "home_score", "away_score", "completed", "winning_team").alias("r")

    def on_series(other: str, also: Sequence[str] = ()) -> Column:
        cond = None
        for k in [*SERIES_KEY, *also]:
            term = F.col(f"s.{k}") == F.col(f"{other}.{k}")
            cond = term if cond is None else cond & term
        return cond

    joined = (
        s.join(o, on_series("o", moment), "left")
        .join(c, on_series("c"), "left")
        .join(r, F.col("s.event_id") == F.col("r.event_id"), "left")
    )
    suggested_price = F.coalesce(F.col("o.entry_price"), F.col("s.price"))
    suggested_point = F.coalesce(F.col("o.entry_point"), F.col("s.point"))
    closing_price = F.col("c.closing_price_proxy")
    clv = (
        F.when(suggested_price > closing_price, F.lit("beat_close"))
        .when(suggested_price == closing_price, F.lit("push_close"))
        .otherwise(F.lit("lost_close"))
    )
    bet_result = F.when(F.col("s.market_key") == "h2h", F.when(
        F.col("s.outcome_name") == F.col("r.winning_team"), F.lit("win")
    ).when(F.col("r.completed") == F.lit(True), F.lit("loss")))
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in ["event_id", "game_date", "commence_time_et", "matchup", "game_state",
                                              "bookmaker_title", "market_key", "outcome_name"]],
        suggested_price.alias("suggested_price"),
        suggested_point.alias("suggested_point"),
        *[F.col(f"s.{k}").alias(k) for k in ["implied_probability", "estimated_fair_probability", "edge",
                                              "expected_value", "confidence_tier", "rationale"]],
        closing_price.alias("closing_price_proxy"),
        F.col("c.closing_point_proxy").alias("closing_point_proxy"),
        clv.alias("clv_result"),
        F.when(clv == "beat_close", 1).otherwise(0).cast("int").alias("clv_win_flag"),
        F.col("r.home_score").alias("home_score"),
        F.col("r.away_score").alias("away_score"),
        F.col("r.completed").alias("completed"),
        F.col("r.winning_team").alias("winning_team"),
        bet_result.alias("bet_result"),
        *[F.col(f"s.{k}").alias(k) for k in moment],
    )


def _count_where(cond: Column) -> Column:
    # sum(when) is NULL on empty input, unlike count_if.
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _share(part: Column, whole: Column, places: int = 4) -> Column:
    return F.round(F.try_divide(part.cast("double"), F.nullif(whole, F.lit(0)).cast("double")), places)


def _clv_measures(count_name: str) -> list[Column]:
    beat = _count_where(F.col("clv_result") == "beat_close")
    return [
        F.count(F.lit(1)).alias(count_name),
        beat.alias("beat_close_count"),
        _count_where(F.col("clv_result") == "push_close").alias("push_close_count"),
        _count_where(F.col("clv_result") == "lost_close").alias("lost_close_count"),
        _share(beat, F.count(F.lit(1))).alias("beat_close_pct"),
        F.round(F.avg("edge"), 4).alias("avg_edge"),
        F.round(F.avg("expected_value"), 4).alias("avg_expected_value"),
    ]


def clv_kpis(evaluation: DataFrame) -> DataFrame:
    """One row: suggestions, beat/push/lost counts, beat share (0-1), mean edge and value."""
    return evaluation.agg(*_clv_measures("total_suggestions"))


def clv_by_tier_and_market(evaluation: DataFrame) -> DataFrame:
    return evaluation.groupBy("confidence_tier", "market_key").agg(*_clv_measures("evaluated_suggestions"))


def clv_by_bookmaker(evaluation: DataFrame) -> DataFrame:
    m = _clv_measures("evaluated_suggestions")
    return evaluation.groupBy("bookmaker_title").agg(*m[:5], m[6])


def clv_trend(evaluation: DataFrame) -> DataFrame:
    """Daily share of suggestions that beat the close, on a 0-100 scale."""
    return (
        evaluation.groupBy("game_date")
        .agg(F.round(F.avg(F.col("clv_win_flag") * 100.0), 2).alias("clv_pct"))
        .orderBy(F.col("game_date").asc_nulls_first())
    )


def suggestion_performance(evaluation: DataFrame) -> DataFrame:
    wins = _count_where(F.col("bet_result") == "win")
    losses = _count_where(F.col("bet_result") == "loss")
    beat = _count_where(F.col("clv_result") == "beat_close")
    return evaluation.groupBy("game_date", "game_state", "confidence_tier").agg(
        F.count(F.lit(1)).alias("suggestion_count"),
        wins.alias("win_count"),
        losses.alias("loss_count"),
        _share(wins, wins + losses).alias("win_pct"),
        beat.alias("beat_close_count"),
        _share(beat, F.count(F.lit(1))).alias("beat_close_pct"),
        F.round(F.avg("edge"), 4).alias("avg_edge"),
        F.round(F.avg("expected_value"), 4).alias("avg_expected_value"),
    )


def platform_kpis(
    latest: DataFrame, suggestions: DataFrame, evaluation: DataFrame, settings: MarketSettings
) -> DataFrame:
    """One-row platform summary for the slate.

    Three global aggregates, each one row, are combined with a cross join of
    one-row inputs (a broadcast nested loop over three rows).
    """
    games = latest.filter(on_slate("game_date", settings)).agg(
        F.countDistinct("event_id").alias("active_games"),
        F.countDistinct("bookmaker_title").alias("bookmakers_tracked"),
    )
    sugg = suggestions.filter(on_slate("game_date", settings)).agg(
        F.count(F.lit(1)).alias("total_suggestions"),
        _count_where(F.col("confidence_tier") == "high").alias("high_confidence_suggestions"),
        F.round(F.avg("expected_value"), 4).alias("avg_expected_value"),
        F.round(F.avg("edge"), 4).alias("avg_edge"),
    )
    beat = _count_where(F.col("clv_result") == "beat_close")
    ev = evaluation.filter(on_slate("game_date", settings)).agg(
        _count_where(F.col("bet_result") == "win").alias("total_wins"),
        _count_where(F.col("bet_result") == "loss").alias("total_losses"),
        beat.alias("beat_close_count"),
        _share(beat, F.count(F.lit(1))).alias("beat_close_pct"),
    )
    return games.crossJoin(sugg).crossJoin(ev).select(
        "active_games",
        "bookmakers_tracked",
        "total_suggestions",
        "high_confidence_suggestions",
        "avg_expected_value",
        "avg_edge",
        "total_wins",
        "total_losses",
        "beat_close_count",
        "beat_close_pct",
    )
