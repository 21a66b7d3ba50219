"""Run settings shared by every market operator.

Operators never read the wall clock: the reporting instant ``as_of`` is an
explicit parameter, and "today" is its calendar date in the market's home
time zone.  Model constants (probability uplifts, tier thresholds) live here
too so that a caller can change them without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

UTC = dt.timezone.utc


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO-8601 instant (``2026-03-01T03:00:00Z``) into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Uplifts:
    """Constant probability uplifts of the rule-based fair-price model.

    The fair probability of an outcome is its implied probability plus one of
    these, chosen by market and price band.
    """

    h2h_long_shot: float = 0.035  # h2h with price >= 200
    h2h_underdog: float = 0.025  # h2h with 120 <= price <= 199
    spreads: float = 0.015
    totals: float = 0.010
    other: float = 0.005


@dataclass(frozen=True)
class Tiers:
    """Edge / expected-value thresholds of the confidence tiers."""

    high_edge: float = 0.03
    high_ev: float = 0.05
    medium_edge: float = 0.015
    medium_ev: float = 0.01


@dataclass(frozen=True)
class MarketSettings:
    """Parameters of one market build.

    ``as_of`` stands in for the clock; ``zone`` decides game dates;
    the slate is ``slate_days`` calendar days starting today;
    ``live_hours`` is the freshness limit of a live moneyline price.
    """

    as_of: dt.datetime
    zone: str = "America/New_York"
    slate_days: int = 2
    live_hours: int = 6
    uplifts: Uplifts = field(default_factory=Uplifts)
    tiers: Tiers = field(default_factory=Tiers)

    @classmethod
    def at(cls, as_of: str | dt.datetime, **kwargs) -> "MarketSettings":
        return cls(as_of=parse_instant(as_of), **kwargs)

    @property
    def as_of_utc(self) -> dt.datetime:
        return parse_instant(self.as_of)

    @property
    def today(self) -> dt.date:
        return self.as_of_utc.astimezone(ZoneInfo(self.zone)).date()

    @property
    def slate_end(self) -> dt.date:
        return self.today + dt.timedelta(days=self.slate_days - 1)

    @property
    def as_of_naive_utc(self) -> dt.datetime:
        """``as_of`` as a naive UTC datetime, the form Spark literals expect."""
        return self.as_of_utc.replace(tzinfo=None)
