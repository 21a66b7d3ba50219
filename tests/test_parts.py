"""Merging of parts: few of them stay, and every reader finds each row once.  The rows are made up for these tests."""

from __future__ import annotations

import os

from courtline.plans.parts import PartLog


def numbers(log: PartLog) -> list[int]:
    return sorted(r.n for r in log.read("t", "n long").collect())


def test_a_hundred_cycles_leave_few_parts_and_all_rows(spark, scratch):
    log = PartLog(spark, scratch)
    most = 0
    for number in range(101):
        log.add(number, {"t": spark.range(number, number + 1).select("id").withColumnRenamed("id", "n").coalesce(1).write.parquet})
        log.merge({"t": lambda names, path: log.rows("t", "n long", names).coalesce(1).write.parquet(path)}, fan_in=5)
        most = max(most, len(log.committed()))
    assert numbers(log) == list(range(101))
    assert max(log.committed()) == 100 and len(log.committed()) <= most <= 13


def test_readers_and_new_parts_are_safe_during_a_merge(spark, scratch):
    log = PartLog(spark, scratch)
    write = lambda number: log.add(number, {"t": spark.createDataFrame([(number,)], "n long").write.parquet})
    for number in range(4):
        write(number)
    before = log.read("t", "n long")

    def merge(names, path):
        assert numbers(log) == [*range(4)]
        log.rows("t", "n long", names).write.parquet(path)
        assert numbers(log) == [*range(4)]
        write(4)  # lands before the merged part counts

    log.merge({"t": merge}, fan_in=3)
    assert numbers(log) == [*range(5)] and len(log.committed()) == 3
    assert sorted(r.n for r in before.collect()) == [*range(4)]


def test_a_merge_that_stops_midway_changes_nothing(spark, scratch):
    log = PartLog(spark, scratch)
    for number in range(4):
        log.add(number, {"t": spark.createDataFrame([(number,)], "n long").write.parquet})

    def stops(names, path):
        log.rows("t", "n long", names).write.parquet(path)
        raise KeyboardInterrupt

    try:
        log.merge({"t": stops}, fan_in=3)
    except KeyboardInterrupt:
        pass
    assert numbers(log) == [*range(4)] and len(log.committed()) == 4 and len(os.listdir(os.path.join(scratch, "t"))) == 5
