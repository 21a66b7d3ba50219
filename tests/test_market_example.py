"""A worked market example, built row by row, through every market operator.

One event (home H, away A) starts 2024-01-31 00:30 UTC, i.e. 19:30 on
2024-01-30 in New York, which is "today" at as_of 2024-01-31 00:00 UTC.  It
has no scores, so it is pregame.  Quotes are from 23:00 UTC on the 30th,
plus one older quote (book X, h2h, A, +220 at 20:00).
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtline.operators import evaluation as ev
from courtline.operators import markets as mk
from courtline.operators import signals as sg
from courtline.plans.market import MarketBuild
from courtline.settings import MarketSettings
from courtline.sources.schemas import MARKET_EVENTS, QUOTES, SCORES

UTC = dt.timezone.utc
AS_OF = "2024-01-31T00:00:00Z"
START = dt.datetime(2024, 1, 31, 0, 30, tzinfo=UTC)
T23 = dt.datetime(2024, 1, 30, 23, 0, tzinfo=UTC)
T20 = dt.datetime(2024, 1, 30, 20, 0, tzinfo=UTC)


def _quote(book, market, outcome, price, point, when):
    rid = f"e1_{book.lower()}_{market}_{outcome}_{when:%Y-%m-%dT%H:%M:%SZ}"
    return (rid, "e1", "basketball", START, "H", "A", book.lower(), book, market, outcome, price, point, when, when)


@pytest.fixture(scope="module")
def build(spark):
    quotes = spark.createDataFrame(
        [
            _quote("X", "h2h", "A", 200.0, None, T23),
            _quote("X", "h2h", "A", 220.0, None, T20),
            _quote("Y", "h2h", "A", 150.0, None, T23),
            _quote("X", "h2h", "H", -250.0, None, T23),
            _quote("X", "spreads", "H", -110.0, -6.5, T23),
            _quote("X", "totals", "Over", -110.0, 220.5, T23),
        ],
        QUOTES,
    )
    events = spark.createDataFrame([("e1", "basketball", "Basketball", START, "H", "A", T20)], MARKET_EVENTS)
    scores = spark.createDataFrame([], SCORES)
    return MarketBuild(quotes, events, scores, MarketSettings.at(AS_OF))


def test_best_price_for_the_away_side(build):
    rows = {(r.market_key, r.outcome_name): r for r in build.best_price_by_outcome.collect()}
    a = rows[("h2h", "A")]
    assert (a.best_bookmaker, a.best_price, a.worst_bookmaker, a.worst_price) == ("X", 200.0, "Y", 150.0)
    assert a.price_gap == 50.0 and a.implied_prob_gap_pp == 6.67
    assert a.slate_bucket == "today" and a.game_date == dt.date(2024, 1, 30)
    assert a.commence_time_et == dt.datetime(2024, 1, 30, 19, 30)


def test_board_state_is_pregame(build):
    states = {r.game_state for r in build.market_board.collect()}
    assert states == {"pregame"}


def test_clv_kpis(build):
    k = ev.clv_kpis(build.bet_evaluation).first()
    assert (k.total_suggestions, k.beat_close_count, k.push_close_count, k.lost_close_count) == (5, 1, 4, 0)
    assert k.beat_close_pct == 0.2
    assert k.avg_edge == 0.018
    assert k.avg_expected_value == 0.0444


def test_research_labels(build):
    r = build.research_signals.collect()
    assert len(r) == 1
    row = r[0]
    assert (row.market_shape_signal, row.pricing_signal, row.context_signal) == (
        "moderate_underdog", "strong_edge", "pregame_market_only")
    assert row.positive_suggestion_count == 5


def test_suggestion_board_keeps_high_and_medium(build):
    tiers = sorted(r.confidence_tier for r in build.suggestion_board.collect())
    assert tiers == ["high", "medium", "medium"]
    opp = {r.bookmaker_title: r.opportunity_count for r in sg.bookmaker_opportunities(build.suggestion_board).collect()}
    assert opp == {"X": 2, "Y": 1}


def test_empty_evaluation_still_gives_one_kpi_row(build):
    empty = build.bet_evaluation.limit(0)
    k = ev.clv_kpis(empty).collect()
    assert len(k) == 1 and k[0].total_suggestions == 0 and k[0].beat_close_count is None
    p = ev.platform_kpis(build.latest_quotes.limit(0), build.bet_suggestions.limit(0), empty, build.settings).collect()
    assert len(p) == 1 and p[0].total_suggestions == 0 and p[0].high_confidence_suggestions is None


def test_state_freshness_window(spark):
    """A scored, unfinished game is live when its price is under 7 hours old; live metrics cut at 6."""
    settings = MarketSettings.at(AS_OF)
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    ages = {"B6": 6.0, "B65": 6.5, "B7": 7.0}
    quotes = spark.createDataFrame(
        [_quote(book, "h2h", "A", 120.0, None, as_of - dt.timedelta(hours=h)) for book, h in ages.items()], QUOTES
    )
    events = spark.createDataFrame([("e1", "basketball", "Basketball", START, "H", "A", T20)], MARKET_EVENTS)
    scores = spark.createDataFrame(
        [("e1_x", "e1", "basketball", "Basketball", START, False, "H", "A", 10, 12, T23, T23)], SCORES
    )
    b = MarketBuild(quotes, events, scores, settings)
    state = {r.bookmaker_title: r.game_state for r in b.market_board.collect()}
    assert state == {"B6": "live", "B65": "live", "B7": "pregame"}
    live = {r.bookmaker_title for r in mk.live_game_metrics(b.market_board, settings).collect()}
    assert live == {"B6"}
