"""Plan checks: marts stay JVM-side, cross joins only combine one-row aggregates, partitions prune."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtline import jobs
from courtline.plans.market import MarketBuild
from courtline.settings import MarketSettings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, sf001):
    return MarketBuild.from_tables(spark, sf001, MarketSettings.at("2026-03-01T03:00:00Z"))


@pytest.mark.parametrize(
    "name",
    ["latest_quotes", "market_board", "best_price_by_outcome", "bet_suggestions", "bet_evaluation",
     "research_signals", "live_game_metrics", "market_state_mix", "platform_kpis"],
)
def test_market_marts_have_no_python_and_no_pairwise_joins(build, name):
    plan = _plan(getattr(build, name))
    assert not any(node in plan for node in PYTHON_NODES)
    if name != "platform_kpis":
        assert not any(node in plan for node in CROSS_NODES)


def test_platform_kpis_cross_joins_only_single_rows(build):
    plan = _plan(build.platform_kpis)
    # Each side of the nested-loop join is a global aggregate (one row).
    assert "BroadcastNestedLoopJoin" in plan
    assert build.platform_kpis.count() == 1


@pytest.mark.parametrize("name", ["best_price_by_outcome", "bet_evaluation", "live_game_metrics"])
def test_quotes_are_ranked_before_they_move(spark, sf001, name):
    """Without a broadcast, too, only quotes combined by series are shuffled, never raw ones by event."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(getattr(MarketBuild.from_tables(spark, sf001, MarketSettings.at("2026-03-01T03:00:00Z")), name)).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "quotes.parquet" in line]
    assert scans
    for scan in scans:
        shuffle = max(i for i in range(scan) if "Exchange hashpartitioning" in lines[i])
        assert any("partial_max" in line or "partial_min" in line for line in lines[shuffle:scan])


def test_slate_scan_prunes_columns(build):
    plan = _plan(build.best_price_by_outcome)
    assert "created_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_history_mart_prunes_day_partitions(spark, sf001):
    history = jobs.quote_history(spark, sf001)
    day = history.select(F.to_date("last_update").alias("d")).dropna().first().d
    filtered = history.filter(F.to_date("last_update") == F.lit(day))
    assert filtered.count() > 0
    written = history.sparkSession.read.parquet(
        history.inputFiles()[0].rsplit("/update_day=", 1)[0]
    ).filter(F.col("update_day") == F.lit(day))
    plan = _plan(written)
    assert "PartitionFilters: [isnotnull(update_day" in plan
