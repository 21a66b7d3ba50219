"""Ranking series: the same rows as comparing every quote in full, without sorting the history."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtline.operators import snapshots as sn
from courtline.plans.market import MarketBuild
from courtline.settings import MarketSettings
from courtline.sources.schemas import TABLE_SCHEMAS

TIMES = ["2026-02-01T00:00:00Z", "2026-02-28T23:59:59Z", "2026-03-01T01:30:00Z", "2026-03-01T02:30:00Z", None]


def made_up_quotes(spark, rows: int = 3000):
    """Quotes made up for these tests: few series, equal times, ids that say another time or none."""
    draw = random.Random(5)
    data = []
    for k in range(rows):
        at, book = draw.choice(TIMES), draw.choice(["a", "ab", "a_b"])
        said = draw.choice([at, at, at, "2026-03-01T0:30:00.0Z", "no_update", TIMES[1]])
        data.append((f"{book}_{k % 7}_{draw.randrange(10**6)}_{said}", f"e{k % 5}" if k % 5 else None, at, draw.choice(TIMES),
                     draw.choice(["Ä", "B", None]), float(draw.randrange(-200, 200)), draw.choice([None, 1.5])))
    frame = spark.createDataFrame(data, "odds_record_id string, event_id string, at string, start string, home_team string, price double, point double")
    given = {"last_update": F.col("at").cast("timestamp"), "commence_time": F.col("start").cast("timestamp")}
    columns = [f.split()[0] for f in TABLE_SCHEMAS["quotes"].split(",")]
    texts = {"bookmaker_title": F.lit("Book"), "market_key": F.lit("h2h"), "outcome_name": F.col("home_team"), "away_team": F.lit("C")}
    return frame.select(*[given.get(c, texts.get(c, F.col(c) if c in frame.columns else F.lit(None).cast("string"))).alias(c) for c in columns])


def test_ranks_equal_a_full_comparison(spark):
    quotes = made_up_quotes(spark).withColumn("created_at", F.lit(None).cast("timestamp"))
    ranks = sn.series_ranks(quotes)
    for got, wanted in (
        (sn.latest_from_ranks(ranks), sn.latest_quotes(quotes)),
        (sn.closing_from_ranks(ranks), sn.closing_quotes(quotes)),
        (sn.opening_from_ranks(ranks), sn.opening_quotes(quotes)),
    ):
        assert got.count() == wanted.count() > 10
        assert got.exceptAll(wanted).count() == 0 == wanted.exceptAll(got).count()


def test_ranks_at_several_moments_equal_ranks_of_what_was_known(spark):
    quotes = made_up_quotes(spark)
    moments = ["2026-02-01T00:00:00Z", "2026-02-10T00:00:00Z", "2026-03-01T02:00:00Z"]
    at_all = sn.series_ranks_at(quotes, moments)
    for k, moment in enumerate([*moments, None]):
        got = at_all.where(F.col("cutoff_no") == k).drop("cutoff_no")
        wanted = sn.series_ranks(quotes if moment is None else quotes.where(F.col("last_update") <= F.lit(moment).cast("timestamp")))
        assert got.count() == wanted.count() > 10
        assert got.exceptAll(wanted).count() == 0 == wanted.exceptAll(got).count()
    steps = at_all._jdf.queryExecution().sparkPlan().toString()
    assert steps.index("explode") < steps.index("Window")  # repeated for each moment after the last shuffle


def _below_first_shuffle(df) -> str:
    """The steps between the scan of quotes and its shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "odds_record_id" in line)
    shuffle = max(i for i in range(scan) if "Exchange hashpartitioning" in lines[i])
    return "\n".join(lines[shuffle:scan])


def test_quotes_are_not_sorted_where_they_are_read(spark, sf001):
    build = MarketBuild.from_tables(spark, sf001, MarketSettings.at("2026-03-01T03:00:00Z"))
    for mart in (build.opening_quotes, build.closing_quotes, build.latest_quotes, build.slate_latest_quotes):
        steps = _below_first_shuffle(mart)
        assert "HashAggregate" in steps and "Sort" not in steps


def test_marts_that_others_read_are_kept_for_a_refresh(spark, sf001):
    build = MarketBuild.from_tables(spark, sf001, MarketSettings.at("2026-03-01T03:00:00Z")).persist_shared()
    kept = [build.market_board, build.best_price_by_outcome, build.bet_suggestions, build.bet_evaluation, build.research_signals]
    assert all(mart.is_cached for mart in kept)
    build.unpersist_shared()
    assert not any(mart.is_cached for mart in kept)
