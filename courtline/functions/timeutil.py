"""Time-zone and slate expressions.

Timestamps are UTC instants (``TimestampType``).  Local wall-clock values are
``TimestampNTZType`` so that they never shift with the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.settings import MarketSettings, parse_instant


def instant(value: str | dt.datetime) -> Column:
    """A ``TimestampType`` literal for a UTC instant, independent of the session zone."""
    moment = parse_instant(value)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving applied), zone-less."""
    col = F.col(ts) if isinstance(ts, str) else ts
    # With no source zone, the instant is first read in the session zone and
    # then moved to ``zone``: the result does not depend on the session zone.
    return F.convert_timezone(None, F.lit(zone), col)


def local_date(ts: Column | str, zone: str) -> Column:
    return F.to_date(local_wall_clock(ts, zone))


def iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text (``2026-03-01T01:00:00Z`` or zone-less) as a UTC instant.

    Zone-less text is read as UTC whatever the session zone is; text that is
    not a timestamp gives NULL instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    zoned = F.when(col.rlike(r"(Z|[+-]\d\d:?\d\d)$"), col).otherwise(F.concat(col, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), col))


def on_slate(game_date: Column | str, settings: MarketSettings) -> Column:
    """True when the game date is today or within the slate that starts today."""
    col = F.col(game_date) if isinstance(game_date, str) else game_date
    return col.between(F.lit(settings.today), F.lit(settings.slate_end))


def starts_on_slate(ts: Column | str, settings: MarketSettings) -> Column:
    """True when an instant's local date is on the slate.

    Comparing instants is far cheaper than finding local dates, so that is only done near the slate.
    """
    col, day = F.col(ts) if isinstance(ts, str) else ts, dt.timedelta(days=1)
    first, last = (instant(d.isoformat()) for d in (settings.today - day, settings.slate_end + 2 * day))
    return col.between(first, last) & on_slate(local_date(col, settings.zone), settings)


def slate_bucket(game_date: Column | str, settings: MarketSettings) -> Column:
    col = F.col(game_date) if isinstance(game_date, str) else game_date
    return F.when(col == F.lit(settings.today), F.lit("today")).when(
        col == F.lit(settings.today + dt.timedelta(days=1)), F.lit("tomorrow")
    )
