"""Newest / oldest snapshot per series.

Every "top-1 per key" in the product is one grouped aggregate of ``max`` or
``min`` over a struct whose leading fields are the ordering and whose tail is
the payload.  Spark orders structs field by field with NULL lowest, so

* ``max(struct(last_update, record_id, ...))`` picks the newest row, a NULL
  time ranking below every time, ties to the greater record id;
* ``min(struct(last_update, record_id, ...))`` picks the oldest row, a NULL
  time ranking before every time, ties to the smaller record id.

Unlike ``row_number`` over a window, the aggregate combines map-side before
the shuffle, so a hot key (one event holding a large share of all rows)
never lands whole in one task, and only one row per key and map partition
crosses the network.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.timeutil import instant, local_date, local_wall_clock

SERIES_KEY = ["event_id", "bookmaker_title", "market_key", "outcome_name"]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    newest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order``.

    ``order`` entries are columns or names; they are compared left to right
    with NULL lowest.  The result holds ``keys`` followed by ``payload``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(p).alias(p) for p in payload]
    pick = F.max if newest else F.min
    return df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_top")).select(
        *keys, *[F.col(f"_top.{p}").alias(p) for p in payload]
    )


def matchup_away_home(away: str = "away_team", home: str = "home_team") -> Column:
    """``away vs home``; NULL when either team is NULL."""
    return F.concat(F.col(away), F.lit(" vs "), F.col(home))


def matchup_home_away(home: str = "home_team", away: str = "away_team") -> Column:
    """``home vs away``; NULL when either team is NULL."""
    return F.concat(F.col(home), F.lit(" vs "), F.col(away))


LATEST_PAYLOAD = ["price", "point", "last_update", "home_team", "away_team", "commence_time"]
EDGE_PAYLOAD = ["price", "point", "last_update"]


def series_ranks(quotes: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Newest and oldest quote of every series.

    Columns: the series key, ``newest`` (a struct with the latest quote's
    price, point, time, teams and start) and ``oldest`` (price, point, time).
    Latest, closing and opening quotes are all projections of this.

    A record id nearly always ends in the quote's update time.  Such quotes are first
    combined by the rest of their id: there the time alone decides, so Spark aggregates
    numbers in a hash table and never sorts the history.  The few rows per series that
    this leaves are then compared in full, with any quote whose id says another time.
    """
    time_text = F.right("odds_record_id", F.lit(20))
    ends_in_time = time_text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$") & (time_text.try_cast("timestamp") == F.col("last_update"))
    timed = F.coalesce(ends_in_time, F.lit(False))
    stem = F.when(timed, F.expr("left(odds_record_id, length(odds_record_id) - 20)")).otherwise(F.col("odds_record_id"))
    # max_by and min_by skip rows without an order, so a missing time gets the lowest one.
    time_order = F.coalesce(F.unix_micros("last_update"), F.lit(-(2**63)))
    teams = ["home_team", "away_team", "commence_time"]
    edges = (
        quotes.select(*keys, *teams, "price", "point", "last_update", timed.alias("_timed"), stem.alias("_stem"), time_order.alias("_order"))
        .groupBy(*keys, *teams, "_timed", "_stem")
        .agg(
            F.max("last_update").alias("_last"),
            F.max_by("price", "_order").alias("_last_price"),
            F.max_by("point", "_order").alias("_last_point"),
            F.min("last_update").alias("_first"),
            F.min_by("price", "_order").alias("_first_price"),
            F.min_by("point", "_order").alias("_first_point"),
        )
    )

    def edge(side: str, payload: Sequence[str]) -> Column:
        at = F.convert_timezone(None, F.lit("UTC"), F.col(side)).cast("string")
        record_id = F.when(F.col("_timed"), F.concat("_stem", F.translate(at, " ", "T"), F.lit("Z"))).otherwise(F.col("_stem"))
        source = {"price": f"{side}_price", "point": f"{side}_point", "last_update": side}
        return F.struct(F.col(side).alias("_o0"), record_id.alias("_o1"), *[F.col(source.get(c, c)).alias(c) for c in payload])

    return merge_series_ranks(edges.select(*keys, edge("_last", LATEST_PAYLOAD).alias("newest"), edge("_first", EDGE_PAYLOAD).alias("oldest")), keys)


def of_events(df: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of ``df`` whose event is among ``events``, a few that are broadcast."""
    keys = F.broadcast(events.select(F.col("event_id").alias("_active_event")))
    # Null-safe, so a series with no event id is kept exactly as the unpruned ranking would.
    return df.join(keys, F.col("event_id").eqNullSafe(F.col("_active_event")), "left_semi")


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Newest quote of every series with its record id, ranked as in ``series_ranks``."""
    return series_ranks(quotes).select(*SERIES_KEY, F.col("newest._o1").alias("odds_record_id"), *[F.col(f"newest.{c}").alias(c) for c in LATEST_PAYLOAD])


def merge_series_ranks(ranks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Combine several ``series_ranks`` outputs (e.g. a base and later deltas) into one row per series.

    ``max`` of the newest structs and ``min`` of the oldest are associative
    and idempotent, so deltas can be folded in any order, and a delta folded
    twice changes nothing.
    """
    return ranks.groupBy(*keys).agg(F.max("newest").alias("newest"), F.min("oldest").alias("oldest"))


def series_ranks_at(quotes: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """``series_ranks`` as of several ascending moments, in one pass over the quotes.

    ``cutoff_no`` k ranks the quotes with a time no later than ``cutoffs[k]``; the number
    after the last one ranks all quotes.  Each quote is combined once, in the period
    between two moments that it falls into.  The few rows per series that this leaves are
    merged in order of time, and each result is repeated for the moments until the next
    only when nothing is left to shuffle.
    """
    end = len(cutoffs)
    period = F.coalesce(*[F.when(F.col("last_update") <= instant(c), F.lit(k)) for k, c in enumerate(cutoffs)], F.lit(end))
    periods = series_ranks(quotes.withColumn("period", period), [*SERIES_KEY, "period"])
    in_order = Window.partitionBy(*SERIES_KEY).orderBy("period")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = periods.select(
        *SERIES_KEY,
        F.max("newest").over(so_far).alias("newest"),
        F.min("oldest").over(so_far).alias("oldest"),
        F.sequence("period", F.lead("period", 1, end + 1).over(in_order) - 1).alias("moments"),
    )
    return standing.select(F.explode("moments").alias("cutoff_no"), *SERIES_KEY, "newest", "oldest")


def latest_from_ranks(ranks: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Latest quote per series (see ``latest_quotes``) from ``series_ranks`` output."""
    top = ranks.select(*SERIES_KEY, *[F.col(f"newest.{c}").alias(c) for c in LATEST_PAYLOAD])
    return _latest_columns(top, zone)


def closing_from_ranks(ranks: DataFrame) -> DataFrame:
    return ranks.select(
        *SERIES_KEY,
        F.col("newest.price").alias("closing_price_proxy"),
        F.col("newest.point").alias("closing_point_proxy"),
        F.col("newest.last_update").alias("closing_last_update"),
    )


def opening_from_ranks(ranks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    return ranks.select(
        *keys,
        F.col("oldest.price").alias("entry_price"),
        F.col("oldest.point").alias("entry_point"),
        F.col("oldest.last_update").alias("entry_last_update"),
    )


def _latest_columns(top: DataFrame, zone: str) -> DataFrame:
    return top.select(
        "event_id",
        local_date("commence_time", zone).alias("game_date"),
        local_wall_clock("commence_time", zone).alias("commence_time_et"),
        matchup_away_home().alias("matchup"),
        "home_team",
        "away_team",
        "bookmaker_title",
        "market_key",
        "outcome_name",
        "price",
        "point",
        "last_update",
    )


def latest_quotes(quotes: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Newest quote of every price series, with the quote row's teams and local date.

    The series key is compared exactly and NULL parts group together.  No
    date filter: callers apply the slate after ranking, so an older quote of
    a rescheduled game can never come back.
    """
    top = top_per_key(quotes, SERIES_KEY, ["last_update", "odds_record_id"], LATEST_PAYLOAD)
    return _latest_columns(top, zone)


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Closing-line proxy: the newest price and point of each series, in-play quotes included."""
    top = top_per_key(quotes, SERIES_KEY, ["last_update", "odds_record_id"], EDGE_PAYLOAD)
    return top.select(
        *SERIES_KEY,
        F.col("price").alias("closing_price_proxy"),
        F.col("point").alias("closing_point_proxy"),
        F.col("last_update").alias("closing_last_update"),
    )


def opening_quotes(quotes: DataFrame) -> DataFrame:
    """Entry-price proxy: the oldest price and point of each series (a NULL time ranks first)."""
    top = top_per_key(quotes, SERIES_KEY, ["last_update", "odds_record_id"], EDGE_PAYLOAD, newest=False)
    return top.select(
        *SERIES_KEY,
        F.col("price").alias("entry_price"),
        F.col("point").alias("entry_point"),
        F.col("last_update").alias("entry_last_update"),
    )


def winning_side(home_score: str = "home_score", away_score: str = "away_score") -> Column:
    h, a = F.col(home_score), F.col(away_score)
    return F.when(h > a, F.col("home_team")).when(a > h, F.col("away_team")).otherwise(F.lit("push"))


def game_results(scores: DataFrame) -> DataFrame:
    """Latest score snapshot per event and the side currently ahead, else ``push``.

    ``completed`` is not required: an unfinished game's leader is reported as
    its winning team, and ties or missing scores are a push.
    """
    top = top_per_key(
        scores,
        ["event_id"],
        ["last_update", "score_record_id"],
        ["home_team", "away_team", "home_score", "away_score", "completed"],
    )
    return top.select(
        "event_id",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        "completed",
        winning_side().alias("winning_team"),
    )


def open_to_close_movement(quotes: DataFrame) -> DataFrame:
    """Line movement per series: opening and closing price, their change, snapshots and price moves.

    One shuffle by series key: a window over each series (ordered by update
    time, then record id) flags snapshots whose price differs from the
    previous timed snapshot, and the grouped aggregate that follows reuses
    the window's partitioning, so no second exchange is planned.
    """
    from courtline.functions.pricing import implied_probability

    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("last_update").asc_nulls_first(), "odds_record_id")
    timed = F.col("last_update").isNotNull()
    flagged = quotes.select(
        *SERIES_KEY,
        "odds_record_id",
        "last_update",
        "price",
        "point",
        (
            timed
            & F.lag(timed, 1, False).over(w)
            & ~F.col("price").eqNullSafe(F.lag("price").over(w))
        ).alias("_moved"),
    )
    order = [F.col("last_update").alias("_t"), F.col("odds_record_id").alias("_id")]
    agg = flagged.groupBy(*SERIES_KEY).agg(
        F.min(F.struct(*order, F.col("price").alias("price"), F.col("point").alias("point"))).alias("_open"),
        F.max(F.struct(*order, F.col("price").alias("price"), F.col("point").alias("point"))).alias("_close"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum(F.col("_moved").cast("bigint")).alias("price_moves"),
    )
    entry, close = F.col("_open.price"), F.col("_close.price")
    return agg.select(
        *SERIES_KEY,
        entry.alias("entry_price"),
        F.col("_open.point").alias("entry_point"),
        close.alias("closing_price"),
        F.col("_close.point").alias("closing_point"),
        (close - entry).alias("price_change"),
        (implied_probability(close) - implied_probability(entry)).alias("implied_change"),
        "snapshot_count",
        "price_moves",
    )
