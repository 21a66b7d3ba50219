"""Histories along time, worked by hand and by brute force.  All prices and scores are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtline.operators import timelines as tl
from courtline.settings import MarketSettings
from courtline.sources.schemas import QUOTES, SCORES

START = dt.datetime(2026, 2, 27, 23, 0)
SERIES = ("e", "Book", "h2h", "H")
SERIES_NAMES = ["event_id", "bookmaker_title", "market_key"]


def quote(number, minutes, price, point=None, event="e", outcome="H"):
    at = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (f"q{number:04}", event, "bb", START, "H", "A", "book", "Book", "h2h", outcome, price, point, at, START)


def score(number, minutes, home, event="e"):
    at = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (f"s{number:04}", event, "bb", "T", START, False, "H", "A", home, 0, at, START)


def scores_beside(spark, quotes, scores, **options):
    table = tl.in_play_prices_with_score(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(scores, SCORES), **options)
    return {r.odds_record_id: (r.home_score, r.score_time) for r in table.collect()}


def test_a_price_has_the_score_of_its_moment(spark):
    quotes = [quote(1, 4, 100.0), quote(2, 5, 110.0), quote(3, 200, 120.0), quote(4, None, 1.0), quote(5, 9, 1.0, event=None), quote(6, 9, 1.0, event="other")]
    scores = [score(1, 5, 2), score(2, 5, None), score(3, 60, 8), score(4, None, 99), score(5, 1, 7, event=None)]
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert scores_beside(spark, quotes, scores) == {"q0002": (None, at(5)), "q0003": (8, at(60))}


@pytest.mark.parametrize("span", [60, 900, 10**6])
def test_scores_of_many_moments_and_later_scores(spark, span):
    draw = random.Random(span)
    quotes = [quote(k, draw.randint(0, 300), 100.0, event=draw.choice("ab")) for k in range(150)]
    scores = [score(k, draw.randint(0, 300), k, event=draw.choice("ab")) for k in range(40)]

    def expected(known):
        out = {}
        for q in quotes:
            past = [(s[10], s[0], s[8]) for s in known if s[1] == q[1] and s[10] <= q[12]]
            if past:
                out[q[0]] = (max(past)[2], max(past)[0])
        return out

    assert scores_beside(spark, quotes, scores, span_seconds=span) == expected(scores)
    noon = START + dt.timedelta(minutes=150)
    early = {q[0] for q in quotes if q[12] < noon}
    first = scores_beside(spark, quotes, [s for s in scores if s[10] < noon], span_seconds=span)
    assert {k: v for k, v in first.items() if k in early} == {k: v for k, v in expected(scores).items() if k in early}


def test_unchanged_prices_form_one_interval_across_days(spark):
    day = 24 * 60
    rows = [
        quote(1, 0, None), quote(2, 10, None), quote(3, 20, 100.0), quote(4, 20, 105.0), quote(5, day, 105.0), quote(6, 3 * day, 105.0),
        quote(7, 3 * day + 5, 105.0, 1.5), quote(8, 4 * day, 105.0), quote(9, None, 7.0), quote(10, 0, 50.0, outcome=None),
    ]
    got = sorted((r for r in tl.price_intervals(spark.createDataFrame(rows, QUOTES)).collect() if r.outcome_name), key=lambda r: r.valid_from)
    minutes = lambda at: None if at is None else (at - START).total_seconds() / 60
    assert [(minutes(r.valid_from), minutes(r.valid_to), r.price, r.point, r.snapshot_count) for r in got] == [
        (0, 20, None, None, 2), (20, 3 * day + 5, 105.0, None, 3), (3 * day + 5, 4 * day, 105.0, 1.5, 1), (4 * day, None, 105.0, None, 1),
    ]


def test_exactly_one_interval_holds_at_any_time(spark):
    draw = random.Random(3)
    times = sorted(draw.sample(range(8 * 24 * 60), 200))
    rows = [quote(k, at, draw.choice([100.0, 110.0, None]), draw.choice([None, None, 2.5])) for k, at in enumerate(times)]
    got = sorted(tl.price_intervals(spark.createDataFrame(rows, QUOTES)).collect(), key=lambda r: r.valid_from)
    assert got[0].valid_from == rows[0][12] and got[-1].valid_to is None
    assert all(a.valid_to == b.valid_from and (a.price, a.point) != (b.price, b.point) for a, b in zip(got, got[1:]))
    assert sum(r.snapshot_count for r in got) == 200
    for row in rows:
        (holds,) = (r for r in got if r.valid_from <= row[12] and (r.valid_to is None or row[12] < r.valid_to))
        assert (holds.price, holds.point) == (row[10], row[11])


def test_intervals_are_not_joined_back_to_their_days(spark):
    """Such a join would shuffle nearly every quote a second time."""
    plan = tl.price_intervals(spark.createDataFrame([quote(1, 0, 100.0)], QUOTES))._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_intervals_equal_a_walk_through_each_series(spark):
    """Series with missing names, equal times and days on which nothing, one or several prices change."""
    draw = random.Random(11)
    rows = [
        quote(k, draw.choice([None, *range(0, 6 * 24 * 60, 180)]), draw.choice([100.0, 100.0, 100.0, 110.0, None]), draw.choice([None, None, 2.5]), outcome=draw.choice(["H", "A", None]))
        for k in range(150)
    ]
    expected = []
    for outcome in ("H", "A", None):
        newest = {row[12]: (row[10], row[11]) for row in rows if row[9] == outcome and row[12]}  # the last of equal times has the greatest id
        runs = []
        for at in sorted(newest):
            if runs and runs[-1][1] == newest[at]:
                runs[-1][2] += 1
            else:
                runs.append([at, newest[at], 1])
        ends = [run[0] for run in runs[1:]] + [None]
        expected += [(outcome, at, end, *terms, size) for (at, terms, size), end in zip(runs, ends)]
    got = tl.price_intervals(spark.createDataFrame(rows, QUOTES)).drop(*SERIES_NAMES).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_alerts_compare_the_two_newest_times(spark):
    rows = [
        quote(1, 0, 300.0), quote(2, 10, -110.0), quote(3, 10, 100.0), quote(4, 20, 150.0), quote(5, None, 900.0),  # 0.4 after 0.5
        quote(6, 0, 100.0, outcome="small"), quote(7, 5, 101.0, outcome="small"),
        quote(8, 0, 100.0, outcome="once"), quote(9, 0, 0.0, outcome="zero"), quote(10, 5, 200.0, outcome="zero"),
    ]
    (alert,) = tl.line_move_alerts(spark.createDataFrame(rows, QUOTES), MarketSettings.at("2026-02-28T01:00:00Z")).collect()
    assert (alert.outcome_name, alert.previous_price, alert.price) == ("H", 100.0, 150.0)
    assert alert.implied_move == pytest.approx(-0.1) and alert.matchup == "A vs H"


def test_alerts_shuffle_only_the_newest_times_of_each_series(spark):
    table = spark.createDataFrame([quote(1, 0, 300.0)], QUOTES)
    plan = tl.line_move_alerts(table, MarketSettings.at("2026-02-28T01:00:00Z"))._jdf.queryExecution().toString()
    assert plan.index("WindowGroupLimit", plan.index("== Physical Plan ==")) > 0 and "Partial" in plan


def test_only_events_with_a_quote_on_the_slate_are_sorted_for_alerts(spark):
    """A new start can move an event onto the slate or off it; the newest quote decides."""
    later = START + dt.timedelta(days=9)

    def starting(at, row):
        return (*row[:3], at, *row[4:])

    rows = [
        starting(later, quote(1, 0, 300.0, event="onto")), quote(2, 5, 100.0, event="onto"),
        quote(3, 0, 300.0, event="off"), starting(later, quote(4, 5, 100.0, event="off")),
        starting(later, quote(5, 0, 300.0, event="never")), starting(later, quote(6, 5, 100.0, event="never")),
        quote(7, 0, 300.0, event=None), quote(8, 5, 100.0, event=None),
    ]
    alerts = tl.line_move_alerts(spark.createDataFrame(rows, QUOTES), MarketSettings.at("2026-02-28T01:00:00Z"))
    assert {(r.event_id, r.previous_price) for r in alerts.collect()} == {("onto", 300.0), (None, 300.0)}
    steps = alerts._jdf.queryExecution().sparkPlan().toString()
    assert "LeftSemi" in steps[steps.rindex("WindowGroupLimit") :]
