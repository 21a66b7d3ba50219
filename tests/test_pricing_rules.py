"""Hand-worked checks of the pricing rules: implied probability, uplift, edge, value and tier."""

from __future__ import annotations

from decimal import Decimal

import pytest

from courtline.functions.pricing import (
    confidence_tier,
    fair_uplift,
    implied_probability,
    payout_multiple,
    potential_profit,
)
from courtline.operators.signals import score_prices
from courtline.settings import MarketSettings


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "price, expected",
    [(-250.0, 250 / 350), (-110.0, 110 / 210), (150.0, 100 / 250), (200.0, 100 / 300), (-100.0, 0.5),
     (100.0, 0.5), (0.0, 1.0), (None, None)],
)
def test_implied_probability(spark, price, expected):
    got = _one(spark, implied_probability("x"), "x double", (price,))
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize(
    "market, price, d",
    [("h2h", 300.0, 0.035), ("h2h", 200.0, 0.035), ("h2h", 199.5, 0.005), ("h2h", 199.0, 0.025),
     ("h2h", 120.0, 0.025), ("h2h", 119.0, 0.005), ("h2h", -250.0, 0.005), ("spreads", -110.0, 0.015),
     ("totals", 101.0, 0.010), ("other", 150.0, 0.005), ("h2h", None, 0.005)],
)
def test_uplift_bands(spark, market, price, d):
    assert _one(spark, fair_uplift("m", "x"), "m string, x double", (market, price)) == pytest.approx(d)


def test_payout_and_profit(spark):
    assert _one(spark, payout_multiple("x"), "x double", (0.0,)) is None
    assert _one(spark, payout_multiple("x"), "x double", (-120.0,)) == pytest.approx(100 / 120)
    # Zero or missing odds pay nothing; a missing stake adds nothing.
    assert _one(spark, potential_profit("s", "o"), "s decimal(18,2), o double", (None, 110.0)) is None
    assert _one(spark, potential_profit("s", "o"), "s decimal(18,2), o double", (Decimal("10.00"), None)) == 0.0


def test_fixture_market_example_values(spark):
    """The five quotes of the worked example: implied, edge, value and tier."""
    rows = [
        ("X", "h2h", "A", 200.0, 0.3333, 0.035, 0.1050, "high"),
        ("Y", "h2h", "A", 150.0, 0.4000, 0.025, 0.0625, "medium"),
        ("X", "h2h", "H", -250.0, 0.7143, 0.005, 0.0070, "low"),
        ("X", "spreads", "H", -110.0, 0.5238, 0.015, 0.0286, "medium"),
        ("X", "totals", "Over", -110.0, 0.5238, 0.010, 0.0191, "low"),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "bookmaker_title string, market_key string, outcome_name string, price double")
    scored = score_prices(df, MarketSettings.at("2024-01-31T00:00:00Z")).collect()
    by_key = {(r.bookmaker_title, r.market_key, r.outcome_name): r for r in scored}
    for book, market, outcome, _, p, edge, ev, tier in rows:
        r = by_key[(book, market, outcome)]
        assert round(r.implied_probability, 4) == p
        assert r.edge == pytest.approx(edge, abs=1e-12)
        assert round(r.expected_value, 4) == ev
        assert r.confidence_tier == tier


def test_spread_thresholds_follow_double_arithmetic(spark):
    """Edge is (p + d) - p in doubles, so a spread uplift can land just under its own threshold."""
    prices = [101.0, 102.0, 103.0, 104.0, 105.0, 106.0]
    df = spark.createDataFrame([("spreads", x) for x in prices], "market_key string, price double")
    got = {r.price: r.confidence_tier for r in score_prices(df, MarketSettings.at("2024-01-31T00:00:00Z")).collect()}
    for x in prices:
        p = 100.0 / (x + 100.0)
        f = p + 0.015
        edge = f - p
        ev = f * (x / 100.0) - (1.0 - f)
        want = "high" if edge >= 0.03 and ev > 0.05 else "medium" if edge >= 0.015 and ev > 0.01 else "low"
        assert got[x] == want


def test_tier_boundaries(spark):
    cases = [(0.03, 0.0501, "high"), (0.03, 0.05, "medium"), (0.015, 0.0101, "medium"), (0.015, 0.01, "low"),
             (0.0149, 0.9, "low")]
    df = spark.createDataFrame(cases, "e double, v double, want string")
    for r in df.select(confidence_tier("e", "v").alias("got"), "want").collect():
        assert r.got == r.want
