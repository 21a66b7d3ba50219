"""Wager marts on a two-game sample, plus the approximate aggregates against exact answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtline.operators import wagers as wg
from courtline.sources import messages as msg
from courtline.sources.schemas import BETS, GAMES, ODDS_TICKS
from courtline.sources.tables import read_table

UTC = dt.timezone.utc
DAY = dt.date(2026, 4, 17)


def _t(h, m):
    return dt.datetime(2026, 4, 20, h, m, tzinfo=UTC)


@pytest.fixture(scope="module")
def sample(spark):
    # Made up: one bettor with two equal stakes, a price of zero, even money, a late tick and a single tick.
    games = spark.createDataFrame(
        [("nba_11", DAY, "2025", "Alpha", "Beta", "scheduled", 0, 0, _t(0, 0)),
         ("nba_12", DAY, "2025", "Gamma", "Delta", "scheduled", 0, 0, _t(0, 0))],
        GAMES,
    )
    bets = spark.createDataFrame(
        [
            ("b1", "ann", "nba_11", "moneyline", "Alpha", Decimal("10.00"), -200.0, _t(9, 0), _t(9, 0)),
            ("b2", "ann", "nba_11", "moneyline", "Beta", Decimal("10.00"), 150.0, _t(9, 0), _t(9, 0)),
            ("b3", "bo", "nba_11", "spread", "Beta +3", Decimal("7.00"), 0.0, _t(9, 30), _t(9, 30)),
            ("b4", "cy", "nba_12", "spread", "Gamma -1", Decimal("30.00"), 100.0, _t(10, 0), _t(10, 0)),
            ("b5", "cy", "nba_12", "moneyline", "Delta", Decimal("6.00"), -100.0, _t(8, 0), _t(11, 0)),
        ],
        BETS,
    )
    ticks = spark.createDataFrame(
        [
            ("o1", "nba_11", "Book", "moneyline", -200.0, 170.0, -3.5, 210.0, _t(12, 0), _t(12, 0)),
            ("o2", "nba_11", "Book", "moneyline", -180.0, 150.0, -3.0, 211.0, _t(13, 0), _t(13, 0)),
            ("o3", "nba_11", "Book", "moneyline", -210.0, 180.0, -4.0, 209.0, _t(11, 0), _t(14, 0)),
            ("o4", "nba_12", "Book", "moneyline", -105.0, -115.0, -1.0, 199.5, _t(12, 30), _t(12, 30)),
        ],
        ODDS_TICKS,
    )
    return games, bets, ticks


def test_activity_by_game(sample):
    games, bets, _ = sample
    rows = {r.game_id: r for r in wg.betting_activity_by_game(wg.bets_with_games(bets, games)).collect()}
    a, b = rows["nba_11"], rows["nba_12"]
    assert (a.bet_count, a.bettor_count, a.total_stake, a.avg_stake, a.total_potential_profit) == (
        3, 2, Decimal("27.00"), Decimal("9.00"), 20.0)
    assert (b.bet_count, b.bettor_count, b.total_stake, b.avg_stake, b.total_potential_profit) == (
        2, 1, Decimal("36.00"), Decimal("18.00"), 36.0)
    assert a.matchup == "Beta vs Alpha"


def test_timing_and_market_mix(sample):
    games, bets, _ = sample
    mix = wg.bet_timing_mix(wg.bets_with_games(bets, games), games).collect()
    assert [(r.bet_timing, r.total_bets, r.total_handle) for r in mix] == [("pregame", 5, Decimal("63.00"))]
    assert float(mix[0].avg_stake) == pytest.approx(12.6)
    by_type = {r.market_type: r for r in wg.handle_by_market_type(bets).collect()}
    assert (by_type["moneyline"].total_bets, by_type["moneyline"].total_handle) == (3, Decimal("26.00"))
    assert (by_type["spread"].total_bets, by_type["spread"].total_handle) == (2, Decimal("37.00"))


def test_odds_range_and_latest_tick(sample):
    games, _, ticks = sample
    rng = {r.game_id: r for r in wg.odds_range_by_game(wg.ticks_with_games(ticks, games)).collect()}
    a, b = rng["nba_11"], rng["nba_12"]
    assert (a.min_home_odds, a.max_home_odds, a.min_away_odds, a.max_away_odds) == (-210.0, -180.0, 150.0, 180.0)
    assert (b.min_away_odds, b.max_away_odds, b.odds_update_count) == (-115.0, -115.0, 1)
    latest = {r.game_id: r for r in wg.latest_tick_by_game(ticks, games).collect()}
    assert latest["nba_11"].last_odds_update_time == dt.datetime(2026, 4, 20, 13, 0)
    assert latest["nba_12"].latest_total_points == 199.5
    assert latest["nba_11"].matchup == "Alpha vs Beta"


def test_unknown_games_are_kept(spark, sample):
    games, bets, _ = sample
    extra = spark.createDataFrame(
        [("b7", "u7", "nba_999", "moneyline", "X", Decimal("5.00"), 0.0, None, None),
         ("b8", "u8", None, "spread", "Y", None, None, None, None)], BETS)
    enriched = wg.bets_with_games(bets.unionByName(extra), games)
    assert enriched.count() == 7
    unknown = {r.bet_id for r in wg.bets_on_unknown_games(bets.unionByName(extra), games).collect()}
    assert unknown == {"b7", "b8"}
    act = {r.game_id: r for r in wg.betting_activity_by_game(enriched).collect()}
    assert act["nba_999"].total_potential_profit == 0.0 and act["nba_999"].game_date is None
    assert act[None].bet_count == 1 and act[None].total_stake is None


def test_approximate_distinct_bettors(spark, sf001):
    bets = msg.landed_table(read_table(spark, sf001, "bet_messages"), msg.BETS)
    games = read_table(spark, sf001, "games")
    enriched = wg.bets_with_games(bets, games)
    exact = {r.game_id: r.n for r in enriched.groupBy("game_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in wg.approx_distinct_bettors_by_game(enriched).collect():
        want = exact[r.game_id]
        if want < 50:
            assert r.approx_bettors == want
        else:
            assert abs(r.approx_bettors - want) <= 0.1 * want
    daily = wg.approx_daily_active_bettors(bets).collect()
    assert sum(r.bet_count for r in daily) == bets.count()


def test_stake_percentile_rank_error(spark, sf001):
    bets = msg.landed_table(read_table(spark, sf001, "bet_messages"), msg.BETS)
    stakes = {}
    for r in bets.filter(F.col("stake").isNotNull()).select("market_type", "stake").collect():
        stakes.setdefault(r.market_type, []).append(r.stake)
    for r in wg.stake_percentiles_by_market(bets).collect():
        values = sorted(stakes[r.market_type])
        n = len(values)
        assert r.bet_count == n
        for q, got in ((0.5, r.p50_stake), (0.9, r.p90_stake), (0.99, r.p99_stake)):
            assert got in values
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
