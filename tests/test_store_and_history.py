"""Store replacement, append-only copies, the suggestion archive, ratings and the back-test."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import evaluation as ev
from courtline.operators import ratings as rt
from courtline.operators import snapshots as sn
from courtline.plans import history as hist
from courtline.plans.market import MarketBuild
from courtline.settings import MarketSettings
from courtline.sources.schemas import BETS, MARKET_EVENTS, SCORES
from courtline.sources.tables import Tables

UTC = dt.timezone.utc


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_archive_replaces_only_its_own_as_of(spark, sf001, scratch):
    path = os.path.join(scratch, "archive")
    t = Tables(spark, sf001)
    a = MarketBuild(t.quotes, t.market_events, t.scores, MarketSettings.at("2026-03-01T03:00:00Z"))
    b = MarketBuild(t.quotes, t.market_events, t.scores, MarketSettings.at("2026-02-28T03:00:00Z"))
    hist.archive_suggestions(a.bet_suggestions, a.settings.as_of_utc, path)
    hist.archive_suggestions(b.bet_suggestions, b.settings.as_of_utc, path)
    hist.archive_suggestions(a.bet_suggestions, a.settings.as_of_utc, path)
    archived = hist.read_archive(spark, path)
    counts = {r.as_of: r["count"] for r in archived.groupBy("as_of").count().collect()}
    assert counts == {dt.datetime(2026, 3, 1, 3, 0): a.bet_suggestions.count(),
                      dt.datetime(2026, 2, 28, 3, 0): b.bet_suggestions.count()}


def test_elo_matches_a_hand_fold(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    events = spark.createDataFrame(
        [(f"g{i}", "bb", "B", start + dt.timedelta(days=i), h, a, start) for i, (h, a) in
         enumerate([("P", "Q"), ("Q", "R"), ("R", "P"), ("P", "Q")])], MARKET_EVENTS)
    scores = [(100, 90), (80, 95), (70, 71), (88, 99)]
    score_rows = spark.createDataFrame(
        [(f"g{i}_x", f"g{i}", "bb", "B", start, True, h, a, s[0], s[1], start, start)
         for i, ((h, a), s) in enumerate(zip([("P", "Q"), ("Q", "R"), ("R", "P"), ("P", "Q")], scores))], SCORES)
    got = {r.team: r for r in rt.team_elo_ratings(sn.game_results(score_rows), events).collect()}
    rating = {"P": 1500.0, "Q": 1500.0, "R": 1500.0}
    for (h, a), (hs, as_) in zip([("P", "Q"), ("Q", "R"), ("R", "P"), ("P", "Q")], scores):
        e = 1 / (1 + 10 ** ((rating[a] - rating[h]) / 400))
        d = 20 * ((1.0 if hs > as_ else 0.0) - e)
        rating[h] += d
        rating[a] -= d
    for team, value in rating.items():
        assert got[team].rating == pytest.approx(value)
    assert (got["P"].games_played, got["P"].wins, got["P"].losses) == (3, 2, 1)


def test_calibration_matches_newton_fit(spark, sf001):
    t = Tables(spark, sf001)
    closing, results = sn.closing_quotes(t.quotes), sn.game_results(t.scores)
    fitted = rt.calibrated_win_probability(closing, results).first()
    rows = rt.closing_consensus(closing, results).collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows])
    beta = np.zeros(2)
    design = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        beta += np.linalg.solve(hess, grad)
    p = 1 / (1 + np.exp(-design @ beta))
    loss = float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert fitted.training_rows == len(rows)
    assert fitted.intercept == pytest.approx(beta[0], rel=1e-4, abs=1e-5)
    assert fitted.slope == pytest.approx(beta[1], rel=1e-4, abs=1e-5)
    assert math.isclose(fitted.log_loss, loss, rel_tol=1e-6)


def test_backtest_cutoff_equals_direct_build(spark, sf001):
    t = Tables(spark, sf001)
    cutoff = dt.datetime(2026, 2, 26, 3, 0, tzinfo=UTC)
    out = hist.backtest_suggestions(t.quotes, t.market_events, t.scores, [cutoff])
    q_c = t.quotes.filter(F.col("last_update").isNotNull() & (F.col("last_update") <= F.lit(cutoff)))
    s_c = t.scores.filter(F.col("last_update").isNotNull() & (F.col("last_update") <= F.lit(cutoff)))
    b = MarketBuild(q_c, t.market_events, s_c, MarketSettings.at(cutoff))
    graded = ev.bet_evaluation(b.bet_suggestions, sn.opening_quotes(q_c), sn.closing_quotes(t.quotes),
                               sn.game_results(t.scores))
    want = {r.confidence_tier: (r["count"], r.beat) for r in graded.groupBy("confidence_tier").agg(
        F.count(F.lit(1)).alias("count"), F.sum((F.col("clv_result") == "beat_close").cast("int")).alias("beat")
    ).collect()}
    got = {r.confidence_tier: (r.suggestion_count, r.beat_close_count) for r in out.collect()}
    assert got == want and got


def test_replays_are_graded_together_and_read_only_their_active_series(spark, sf001):
    t = Tables(spark, sf001)
    cutoffs = hist.backtest_cutoffs(dt.datetime(2026, 2, 28, 3, 0, tzinfo=UTC), 2)
    replayed = lambda some: hist.backtest_suggestions(t.quotes, t.market_events, t.scores, some)
    both = replayed(cutoffs)
    _same(both, replayed(cutoffs[:1]).unionByName(replayed(cutoffs[1:])))
    leaves = both._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).relation().location().rootPaths().head().toString() for i in range(leaves.size())]
    assert sum("/backtest-ranks/" in path for path in read) == 1  # for the closing lines of all replays
