"""Team strength ratings and a fitted win-probability model.

Elo is a sequential recurrence: each game's update needs both teams'
ratings after their previous games, so there is no exact way to split one
league's season across tasks.  Spark reduces the history to one row per
completed game first; the fold then runs over those rows in a single
``applyInPandas`` group, whose size is the number of games played (a few
thousand per league-season), not the volume of quotes or scores.

The win-probability model is a two-parameter logistic regression fitted
by Newton-Raphson, each step one distributed aggregate over one row per
finished event.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.pricing import implied_probability

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

ELO_SCHEMA = "team string, rating double, games_played bigint, wins bigint, losses bigint"


def decided_games(results: DataFrame, market_events: DataFrame) -> DataFrame:
    """Completed games with both scores, a winner and known teams, with their start time."""
    starts = market_events.filter(F.col("commence_time").isNotNull()).select("event_id", "commence_time")
    return (
        results.filter(
            (F.col("completed") == F.lit(True))
            & F.col("home_score").isNotNull()
            & F.col("away_score").isNotNull()
            & (F.col("home_score") != F.col("away_score"))
            & F.col("home_team").isNotNull()
            & F.col("away_team").isNotNull()
        )
        .join(starts, "event_id", "inner")
        .select("event_id", "commence_time", "home_team", "away_team", "home_score", "away_score")
    )


def _elo_fold(games: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["commence_time", "event_id"], kind="mergesort")
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    won: dict[str, int] = {}
    for home, away, hs, as_ in zip(games["home_team"], games["away_team"], games["home_score"], games["away_score"]):
        rh, ra = rating.get(home, ELO_START), rating.get(away, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
        s = 1.0 if hs > as_ else 0.0
        delta = ELO_K * (s - expected)
        rating[home], rating[away] = rh + delta, ra - delta
        for team in (home, away):
            played[team] = played.get(team, 0) + 1
        winner = home if s == 1.0 else away
        won[winner] = won.get(winner, 0) + 1
    teams = sorted(rating)
    return pd.DataFrame(
        {
            "team": teams,
            "rating": [rating[t] for t in teams],
            "games_played": [played[t] for t in teams],
            "wins": [won.get(t, 0) for t in teams],
            "losses": [played[t] - won.get(t, 0) for t in teams],
        }
    )


def team_elo_ratings(results: DataFrame, market_events: DataFrame) -> DataFrame:
    """Elo rating of every team after all decided games, processed in start-time order."""
    games = decided_games(results, market_events)
    return games.groupBy(F.lit(1).alias("_league")).applyInPandas(_elo_fold, ELO_SCHEMA)


def closing_consensus(closing: DataFrame, results: DataFrame) -> DataFrame:
    """Training rows: one per decided event with the log-odds of the books' closing home probability.

    Per book, the no-margin home probability is ``p(home) / (p(home) + p(away))``
    from its closing moneyline prices; books are averaged, then turned into
    log-odds.  The label is 1 when the home side won.
    """
    decided = results.filter(
        (F.col("completed") == F.lit(True))
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & (F.col("home_score") != F.col("away_score"))
    ).select("event_id", "home_team", "away_team", (F.col("home_score") > F.col("away_score")).cast("double").alias("label"))
    h2h = closing.filter(
        (F.col("market_key") == "h2h")
        & F.col("closing_price_proxy").isNotNull()
        & (F.col("closing_price_proxy") != 0)
    ).select("event_id", "bookmaker_title", "outcome_name", F.col("closing_price_proxy").alias("price"))
    home = h2h.alias("h")
    away = h2h.alias("a")
    d = decided.alias("d")
    paired = (
        d.join(home, (F.col("h.event_id") == F.col("d.event_id")) & (F.col("h.outcome_name") == F.col("d.home_team")))
        .join(
            away,
            (F.col("a.event_id") == F.col("d.event_id"))
            & (F.col("a.outcome_name") == F.col("d.away_team"))
            & F.col("a.bookmaker_title").eqNullSafe(F.col("h.bookmaker_title")),
        )
        .select(
            F.col("d.event_id").alias("event_id"),
            F.col("d.label").alias("label"),
            implied_probability(F.col("h.price")).alias("ph"),
            implied_probability(F.col("a.price")).alias("pa"),
        )
    )
    per_event = paired.groupBy("event_id", "label").agg(F.avg(F.col("ph") / (F.col("ph") + F.col("pa"))).alias("m"))
    return per_event.select("event_id", "label", F.log(F.col("m") / (F.lit(1.0) - F.col("m"))).alias("x"))


def _newton_sums(data: DataFrame, a: float, b: float) -> tuple[float, ...]:
    """Gradient and Hessian sums of the log-likelihood at (a, b), in one Spark aggregate."""
    z = F.lit(a) + F.lit(b) * F.col("x")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    w = p * (F.lit(1.0) - p)
    r = F.col("label") - p
    # Negative log-likelihood, with log1p(exp(.)) so large |z| stays finite.
    nll = F.when(F.col("label") == 1.0, F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))
    row = data.agg(
        F.sum(r), F.sum(r * F.col("x")), F.sum(w), F.sum(w * F.col("x")), F.sum(w * F.col("x") * F.col("x")),
        F.avg(nll), F.count(F.lit(1)),
    ).first()
    return tuple(float(v) if v is not None else 0.0 for v in row)


def calibrated_win_probability(
    closing: DataFrame, results: DataFrame, max_iter: int = 50, tol: float = 1e-12
) -> DataFrame:
    """Fit ``P(home win) = 1 / (1 + exp(-(a + b x)))`` by maximum likelihood; one row of results.

    Newton-Raphson on the two parameters: each iteration is one distributed
    aggregate over the training rows (gradient and 2x2 Hessian sums), and
    only those seven numbers reach the driver.  Convergence is quadratic, so
    a handful of passes reach machine precision.  A fit that does not converge
    is an error.  If the rows determine no curve (too few, or outcomes that the prices separate
    completely), intercept, slope and loss are NULL.
    """
    rows = closing_consensus(closing, results).filter(F.col("x").isNotNull())
    data = rows.select("label", "x").persist()
    spark = rows.sparkSession
    schema = "intercept double, slope double, training_rows bigint, log_loss double"
    a = b = 0.0
    g0, g1, h00, h01, h11, loss, n = _newton_sums(data, a, b)
    for _ in range(max_iter):
        det = h00 * h11 - h01 * h01
        if n == 0:
            break
        if det <= 0 or not math.isfinite(det):
            data.unpersist()
            return spark.createDataFrame([(None, None, int(n), None)], schema)
        da = (h11 * g0 - h01 * g1) / det
        db = (h00 * g1 - h01 * g0) / det
        a, b = a + da, b + db
        g0, g1, h00, h01, h11, loss, n = _newton_sums(data, a, b)
        if abs(da) + abs(db) <= tol * (1.0 + abs(a) + abs(b)):
            break
    else:
        data.unpersist()
        raise ValueError(f"the win-probability fit did not converge in {max_iter} steps")
    data.unpersist()
    if n == 0:
        return spark.createDataFrame([(None, None, 0, None)], schema)
    return spark.createDataFrame([(a, b, int(n), loss if math.isfinite(loss) else None)], schema)
