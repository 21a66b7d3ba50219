"""Histories read along time: prices beside the score of their moment, price intervals, and sudden moves.

One busy event may hold a large share of all rows, so no task gets a whole event or
series.  History is cut into spans of time, each handled on its own; what a span needs from
those before it (the last score, the last price) comes from a small table with one row
for each span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.pricing import implied_probability
from courtline.functions.timeutil import local_date, on_slate, starts_on_slate, utc_date
from courtline.operators.snapshots import LATEST_PAYLOAD, SERIES_KEY, matchup_away_home, of_events
from courtline.settings import MarketSettings

#: Length of the spans in which prices meet scores.
SPAN_SECONDS = 900

PRICE_WITH_SCORE = [
    "odds_record_id", "event_id", "bookmaker_title", "market_key", "outcome_name", "price", "point", "last_update",
    "home_score", "away_score", "completed", "score_time",
]
INTERVAL_COLUMNS = [*SERIES_KEY, "valid_from", "valid_to", "price", "point", "snapshot_count"]


def in_play_prices_with_score(quotes: DataFrame, scores: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Each price quoted since its event's first timed score, with the score as it stood then.

    The score is the newest one not after the price; of equal times the greater record id
    counts.  A score that arrives later never changes the row of an earlier price.  Prices
    and scores without a time or an event are left out.

    Within a span of time, a running value carries the last score from row to row.  The
    last score before a span is put at its head, found from one row for each span.
    """
    span = F.floor(F.unix_seconds("last_update") / span_seconds).alias("span")
    placed = F.col("event_id").isNotNull() & F.col("last_update").isNotNull()
    state = F.struct(
        F.col("last_update").alias("score_time"), "score_record_id", "home_score", "away_score", F.col("completed").alias("completed")
    ).alias("score")
    timed_scores = scores.where(placed).select("event_id", span, state)
    priced = quotes.where(placed).select("event_id", span, F.struct(*PRICE_WITH_SCORE[:8]).alias("quote"))
    # One row for each event and span with any price or score; the newest score of earlier spans goes to its head.
    spans = (
        timed_scores.select("event_id", "span", "score")
        .unionByName(priced.select("event_id", "span", F.lit(None).alias("score")))
        .groupBy("event_id", "span")
        .agg(F.max("score").alias("newest"))
    )
    earlier = Window.partitionBy("event_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    heads = spans.select("event_id", "span", F.last("newest", ignorenulls=True).over(earlier).alias("score")).where("score is not null")
    moments = (
        heads.unionByName(timed_scores)
        .withColumn("quote", F.lit(None))
        .unionByName(priced.withColumn("score", F.lit(None)).select("event_id", "span", "score", "quote"))
        .withColumn("at", F.coalesce("score.score_time", "quote.last_update"))
    )
    # At equal times scores come first, the greater record id last.
    until_now = Window.partitionBy("event_id", "span").orderBy("at", F.col("score").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    seen = moments.withColumn("score", F.last("score", ignorenulls=True).over(until_now)).where("quote is not null and score is not null")
    return seen.select("quote.*", "score.*").select(*PRICE_WITH_SCORE)


def _same(a: Column | str, b: Column | str) -> Column:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return a["price"].eqNullSafe(b["price"]) & a["point"].eqNullSafe(b["point"])


def price_intervals(quotes: DataFrame) -> DataFrame:
    """Times during which a series' price and point stood unchanged, and how many snapshots say so.

    From the first snapshot of a series on, exactly one interval holds at any time; its
    end is the start of the next, NULL for the last.  Quotes without a time are left out,
    and of several at one time the one with the greatest record id counts.

    Each day of a series is condensed on its own.  Intervals that begin and end between two
    changes of one day are complete there.  The others touch the day's first or last
    snapshot: they come from one row for each day, which tells whether its first price goes
    on from the day before, how many snapshots came before it, and when the price changes
    next.
    """
    day_of = [*SERIES_KEY, "day"]
    of_day = Window.partitionBy(*day_of)
    in_order = of_day.orderBy("last_update", "odds_record_id", "terms")
    snapshots = (
        quotes.where("last_update is not null")
        .select(*SERIES_KEY, utc_date("last_update").alias("day"), "last_update", "odds_record_id", F.struct("price", "point").alias("terms"))
        .withColumn("later", F.lead("last_update").over(in_order))
        .where("later is null or later != last_update")
        .withColumn("before", F.lag("terms").over(in_order))
        .withColumn("number", (F.row_number().over(in_order) - 1).cast("long"))
    )
    # Each change says when it was, how many snapshots of its day came before, and what holds from then on.
    changed = F.col("before").isNotNull() & ~_same("terms", "before")
    change = F.struct(F.col("last_update").alias("at"), "number", "terms")

    def interval(start: str, terms: str, end: Column, count: Column) -> Column:
        return F.struct(
            F.col(start).alias("valid_from"),
            end.alias("valid_to"),
            F.col(f"{terms}.price").alias("price"),
            F.col(f"{terms}.point").alias("point"),
            count.alias("snapshot_count"),
        )

    within_days = (
        snapshots.where(changed)
        .select(*day_of, change.alias("change"))
        .withColumn("next", F.lead("change").over(of_day.orderBy("change.at")))
        .where("next is not null")
        .select(*SERIES_KEY, interval("change.at", "change.terms", F.col("next.at"), F.col("next.number") - F.col("change.number")).alias("interval"))
    )
    days = snapshots.groupBy(*day_of).agg(
        F.count("*").alias("size"),
        F.min(F.struct("last_update", "terms")).alias("first"),
        F.max(F.struct("last_update", "terms")).alias("last"),
        F.min(F.when(changed, change)).alias("first_change"),
        F.max(F.when(changed, change)).alias("last_change"),
    )
    by_day = Window.partitionBy(*SERIES_KEY).orderBy("day")
    following = by_day.rowsBetween(1, Window.unboundedFollowing)
    linked = (
        days.withColumn("yesterday", F.lag("last.terms").over(by_day))
        .withColumn("goes_on", F.col("yesterday").isNotNull() & _same("first.terms", "yesterday"))
        .withColumn("passed", F.sum("size").over(by_day) - F.col("size"))
        .withColumn("total", F.sum("size").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("start", F.when(~F.col("goes_on"), F.struct(F.col("first.last_update").alias("at"), F.col("passed").alias("number"))))
        .withColumn("turn", F.when(F.col("first_change").isNotNull(), F.struct(F.col("first_change.at").alias("at"), (F.col("first_change.number") + F.col("passed")).alias("number"))))
        .withColumn("next", F.first(F.coalesce("start", "turn"), ignorenulls=True).over(following))
    )
    # Snapshots from the start of the day until the price changes on a later one.
    until_next = F.coalesce("next.number", "total") - F.col("passed")
    opening = interval("first.last_update", "first.terms", F.coalesce("first_change.at", "next.at"), F.coalesce("first_change.number", until_next))
    closing = interval("last_change.at", "last_change.terms", F.col("next.at"), until_next - F.col("last_change.number"))
    at_edges = linked.select(
        *SERIES_KEY,
        F.explode(F.array_compact(F.array(F.when(~F.col("goes_on"), opening), F.when(F.col("last_change").isNotNull(), closing)))).alias("interval"),
    )
    return within_days.unionByName(at_edges).select(*SERIES_KEY, "interval.*").select(*INTERVAL_COLUMNS)


def line_move_alerts(quotes: DataFrame, settings: MarketSettings, threshold: float = 0.03) -> DataFrame:
    """Slate series whose latest price moved by more than ``threshold`` in implied probability since the snapshot before.

    Quotes of events that no quote puts on the slate drop out where they are read, so that
    only the others are sorted.  Of these the quotes of a series' two newest distinct times
    are compared.  Spark keeps just these on the map side, so history is not shuffled.
    Series with a NULL or zero price, or with one snapshot only, give no alert.
    """
    timed = quotes.where("last_update is not null")
    slate_events = timed.where(starts_on_slate("commence_time", settings)).select("event_id").distinct()
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("last_update").desc())
    snapshot = F.struct("last_update", "odds_record_id", *(c for c in LATEST_PAYLOAD if c != "last_update"))
    recent = (
        of_events(timed, slate_events)
        .withColumn("age", F.dense_rank().over(newest_first))
        .where("age <= 2")
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.when(F.col("age") == 1, snapshot)).alias("newest"), F.max(F.when(F.col("age") == 2, snapshot)).alias("previous"))
        .where("newest.price != 0 and previous.price != 0")
    )
    implied_move = implied_probability("newest.price") - implied_probability("previous.price")
    return (
        recent.select(
            "event_id",
            local_date("newest.commence_time", settings.zone).alias("game_date"),
            matchup_away_home("newest.away_team", "newest.home_team").alias("matchup"),
            *SERIES_KEY[1:],
            F.col("previous.price").alias("previous_price"),
            F.col("previous.point").alias("previous_point"),
            F.col("previous.last_update").alias("previous_update"),
            "newest.price",
            "newest.point",
            "newest.last_update",
            implied_move.alias("implied_move"),
        )
        .where(on_slate("game_date", settings))
        .where(F.abs("implied_move") > threshold)
    )
