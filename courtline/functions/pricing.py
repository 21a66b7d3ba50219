"""Column expressions for American odds.

All of these are plain Spark expressions, so they stay inside whole-stage
code generation.  Arithmetic is done in double, in the same order as the
published formulas, because several tier thresholds sit exactly on values
that double rounding can push either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.settings import Tiers, Uplifts

# What each suggestion says about itself: the rule that fired and its threshold.
RATIONALE_H2H = "Rule h2h: edge of 0.03 or more"
RATIONALE_SPREAD = "Rule spreads: edge of 0.015 or more"
RATIONALE_TOTALS = "Rule totals: edge of 0.01 or more"
RATIONALE_WATCH = "No rule met: edge below the threshold of its market"


def _dbl(x: Column | str) -> Column:
    col = F.col(x) if isinstance(x, str) else x
    return col.cast("double")


def implied_probability(price: Column | str) -> Column:
    """Break-even win probability of an American price, bookmaker margin included.

    ``|x| / (|x| + 100)`` for favourites (x < 0), ``100 / (x + 100)`` otherwise.
    NULL for a NULL price.
    """
    x = _dbl(price)
    return F.when(x < 0, F.abs(x) / (F.abs(x) + F.lit(100.0))).when(
        x.isNotNull(), F.lit(100.0) / (x + F.lit(100.0))
    )


def payout_multiple(price: Column | str) -> Column:
    """Profit per unit staked: ``x / 100`` for x > 0, ``100 / |x|`` for x < 0, NULL for 0 or NULL."""
    x = _dbl(price)
    return F.when(x > 0, x / F.lit(100.0)).when(x < 0, F.lit(100.0) / F.abs(x))


def fair_uplift(market_key: Column | str, price: Column | str, uplifts: Uplifts = Uplifts()) -> Column:
    """The constant probability uplift ``d`` of the rule-based model."""
    m = F.col(market_key) if isinstance(market_key, str) else market_key
    x = _dbl(price)
    return (
        F.when((m == "h2h") & (x >= 200), F.lit(uplifts.h2h_long_shot))
        .when((m == "h2h") & (x >= 120) & (x <= 199), F.lit(uplifts.h2h_underdog))
        .when(m == "spreads", F.lit(uplifts.spreads))
        .when(m == "totals", F.lit(uplifts.totals))
        .otherwise(F.lit(uplifts.other))
    )


def confidence_tier(edge: Column | str, expected_value: Column | str, tiers: Tiers = Tiers()) -> Column:
    e = F.col(edge) if isinstance(edge, str) else edge
    ev = F.col(expected_value) if isinstance(expected_value, str) else expected_value
    return (
        F.when((e >= tiers.high_edge) & (ev > tiers.high_ev), F.lit("high"))
        .when((e >= tiers.medium_edge) & (ev > tiers.medium_ev), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def rationale(market_key: Column | str, edge: Column | str) -> Column:
    m = F.col(market_key) if isinstance(market_key, str) else market_key
    e = F.col(edge) if isinstance(edge, str) else edge
    return (
        F.when((m == "h2h") & (e >= 0.03), F.lit(RATIONALE_H2H))
        .when((m == "spreads") & (e >= 0.015), F.lit(RATIONALE_SPREAD))
        .when((m == "totals") & (e >= 0.01), F.lit(RATIONALE_TOTALS))
        .otherwise(F.lit(RATIONALE_WATCH))
    )


def potential_profit(stake: Column | str, odds: Column | str) -> Column:
    """Profit a winning wager would pay: ``stake * payout``, 0 for zero or NULL odds.

    A NULL stake yields NULL, which adds nothing to a sum.
    """
    s = _dbl(stake)
    return s * F.coalesce(payout_multiple(odds), F.lit(0.0))
