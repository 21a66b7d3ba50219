"""Last prices before the start, worked by hand.  All games, prices and bets are made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from courtline.operators import pregame as pg
from courtline.sources.schemas import BETS, GAME_TICKS, GAMES, ODDS_TICKS, QUOTES, SCORES

START = dt.datetime(2026, 2, 27, 23, 0)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def quote(number, minutes, outcome, price, market="h2h", point=None, book="Book", event="e"):
    return (f"q{number:03}", event, "bb", at(999), "H", "A", "book", book, market, outcome, price, point, at(minutes), START)


def score(number, minutes, home, away, completed=True, event="e", start=0):
    return (f"s{number}", event, "bb", "T", at(start), completed, "H", "A", home, away, at(minutes), START)


def tick(number, minutes, home, away, game="g", market="moneyline"):
    return (f"o{number}", game, "Book", market, home, away, None, None, at(minutes), START)


def bet(number, user, minutes, selection, odds, game="g", market="moneyline"):
    return (f"b{number}", user, game, market, selection, Decimal(5), odds, at(minutes), START)


def test_bets_are_judged_by_the_last_price_before_their_own_games_start(spark):
    games = [(g, None, "2025", "H", "A", "final", 1, 0, START) for g in ("g", "late", "unpriced")]
    game_ticks = [
        ("t1", "g", "scheduled", 0, 0, at(-90), START), ("t2", "g", "final", 9, 0, at(60), START), ("t3", "g", "in_progress", 0, 0, at(0), START),
        ("t4", "late", "final", 0, 0, at(100), START), ("t5", "unpriced", "final", 0, 0, at(0), START),
    ]
    ticks = [
        tick(1, -50, 500.0, 500.0), tick(2, -5, -110.0, 0.0), tick(3, -5, 120.0, -140.0), tick(4, 0, 900.0, 900.0), tick(5, None, 1.0, 1.0),
        tick(6, -1, 7.0, 7.0, market="spread"), tick(7, 50, 200.0, None, game="late"), tick(8, 5, 200.0, 200.0, game="unpriced"),
    ]
    bets = [
        bet(1, "u", -60, "H", 130.0), bet(2, "u", -1, "H", 120.0), bet(3, "u", -1, "A", -150.0), bet(4, "u", 0, "H", 130.0),
        bet(5, "u", -1, "h", 130.0), bet(6, "u", -1, "H", 0.0), bet(7, "u", -1, "H", None), bet(8, "u", -1, "H", 130.0, market="spread"),
        bet(9, None, 60, "H", 250.0, game="late"), bet(10, "v", 60, "A", 250.0, game="late"), bet(11, "v", -9, "H", 250.0, game="unpriced"),
        bet(12, "v", None, "H", 250.0), bet(13, "v", -9, "H", 250.0, game=None),
    ]
    got = pg.bettor_closing_value(
        spark.createDataFrame(bets, BETS), spark.createDataFrame(ticks, ODDS_TICKS),
        spark.createDataFrame(game_ticks, GAME_TICKS), spark.createDataFrame(games, GAMES),
    )
    rows = {r.user_id: tuple(r)[1:] for r in got.collect()}
    assert set(rows) == {"u", None}
    assert rows["u"][:4] == (3, 1, 1, 1)
    assert rows["u"][4:] == pytest.approx((1 / 3, (100 / 230 + 100 / 220 + 150 / 250) / 3, (2 * 100 / 220 + 140 / 240) / 3))
    assert rows[None][:4] == (1, 1, 0, 0)


def test_books_are_scored_by_pregame_prices_of_both_teams(spark):
    quotes = [
        quote(1, -9, "H", 300.0), quote(2, -1, "H", -100.0), quote(3, -1, "A", 100.0), quote(4, 0, "H", -900.0), quote(5, None, "A", 5.0),
        quote(6, -1, "H", -300.0, book="Half"), quote(7, -1, "H", -300.0, book=None), quote(8, -1, "A", 300.0, book=None),
        quote(9, -1, "H", -300.0, book="Sure"), quote(10, -1, "A", 300.0, book="Sure"), quote(11, -1, "H", -300.0, book="Sure", event="tie"),
        quote(12, -9, "H", -300.0, book="Zero"), quote(13, -9, "A", 300.0, book="Zero"), quote(14, -1, "A", 0.0, book="Zero"),
        quote(15, -1, "A", 300.0, book="Sure", event="tie"),
    ]
    scores = [score(1, 60, 0, 9, completed=False), score(2, 90, 3, 2), score(3, 90, 4, 4, event="tie")]
    got = pg.forecast_accuracy_by_book(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(scores, SCORES))
    rows = {r.bookmaker_title: tuple(r)[1:] for r in got.collect()}
    assert set(rows) == {"Book", "Sure"}
    assert rows["Book"] == pytest.approx((1, 0.25, 0.6931471805599453))
    assert rows["Sure"] == pytest.approx((1, 0.0625, 0.2876820724517809))


def test_lines_are_graded_in_all_markets(spark):
    quotes = [
        quote(1, -1, "H", 150.0), quote(2, -1, "A", -200.0), quote(3, -1, "H", -110.0, "spreads", -3.0), quote(4, -1, "A", -110.0, "spreads", 3.5),
        quote(5, -1, "Over", -200.0, "totals", 10.0), quote(6, -1, "Under", 0.0, "totals", 10.0), quote(7, -1, "Draw", 900.0),
        quote(8, -1, "H", 100.0, "spreads", None, book="Bare"), quote(9, 5, "H", 100.0, book="Late"), quote(10, -1, "H", 100.0, event="open"),
    ]
    scores = [score(1, 90, 7, 4), score(2, 90, 7, 4, completed=False, event="open")]
    got = pg.pregame_line_results(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(scores, SCORES))
    assert {(r.bookmaker_title, r.market_key, r.outcome_name): (r.margin, r.result, r.profit) for r in got.collect()} == {
        ("Book", "h2h", "H"): (3.0, "win", 1.5), ("Book", "h2h", "A"): (-3.0, "loss", -1.0),
        ("Book", "spreads", "H"): (0.0, "push", 0.0), ("Book", "spreads", "A"): (0.5, "win", 100 / 110),
        ("Book", "totals", "Over"): (1.0, "win", 0.5), ("Book", "totals", "Under"): (-1.0, "loss", None),
        ("Book", "h2h", "Draw"): (None, None, None), ("Bare", "spreads", "H"): (None, None, None),
    }
