"""Tables that grow by whole parts, each visible only once it is complete.

Several tables that must agree grow together under one folder::

    <base>/<table>/part=<number>-<attempt>/   one attempt's rows of one table
    <base>/_commits/<number>-<attempt>        created last: this attempt is the part

A job that stops between two writes leaves an attempt without a marker, which
readers ignore; the next attempt writes the whole part anew beside it.

Small parts are merged into larger ones.  A merged part is named ``<first>_<last>`` after the
parts it holds; once its marker is there, readers take it in their place.  So a reader
finds every row once, before, during and after a merge, and parts that are added
meanwhile stay.  The merged parts' folders are left to readers that still use them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from itertools import takewhile
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.plans.store import _fs


#: So many parts of one size class are merged into one.
FAN_IN = 16


class PartLog:
    """The committed parts of the tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def committed(self) -> dict[int, str]:
        """Folder name of each committed part by its (last) number, in order."""
        hpath, fs = _fs(self.spark, os.path.join(self.base, "_commits"))
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        spans = []
        for name in names:
            first, _, last = name.split("-")[0].partition("_")
            spans.append((int(first), -int(last or first), name))
        # Of several that begin with the same part, the longest counts, and of two attempts always the same one.
        found: dict[int, str] = {}
        for first, last, name in sorted(spans):
            if first > max(found, default=-1):
                found[-last] = name
        return found

    def merge(self, mergers: dict[str, Callable[[list[str], str], None]], fan_in: int = FAN_IN) -> None:
        """Merge the newest parts as long as ``fan_in`` of them are of one size class.

        Each table's merger gets the names of the parts, oldest first, and the new folder.  As digits
        in a number, ``fan_in`` parts of one class form one of the next, so a row is written again
        only as often as the count of parts has digits.  Part 0, which the log started from, stays.
        One job may merge at a time.
        """
        while True:
            parts = self.committed()
            firsts = {last: int(name.split("-")[0].partition("_")[0]) for last, name in parts.items()}
            classes = {last: int(log(last - firsts[last] + 1, fan_in) + 1e-9) for last in parts}
            newest = list(takewhile(lambda last: last > 0 and classes[last] == classes[max(parts)], reversed(parts)))[::-1]
            if len(newest) < fan_in:
                return
            name = f"{firsts[newest[0]]}_{newest[-1]}-{uuid.uuid4().hex}"
            for table, merge in mergers.items():
                merge([parts[last] for last in newest], os.path.join(self.base, table, f"part={name}"))
            self._commit(name)

    def add(self, number: int, writers: dict[str, Callable[[str], None]]) -> None:
        """Write part ``number``: each table's writer gets a new folder; all become visible together."""
        name = f"{number}-{uuid.uuid4().hex}"
        for table, write in writers.items():
            write(os.path.join(self.base, table, f"part={name}"))
        self._commit(name)

    def _commit(self, name: str) -> None:
        hpath, fs = _fs(self.spark, os.path.join(self.base, "_commits", name))
        fs.create(hpath, False).close()

    def newest_has(self, table: str) -> bool:
        """Whether the newest part, if any, has ``table``: parts may be older than one of their tables."""
        for name in list(self.committed().values())[-1:]:
            hpath, fs = _fs(self.spark, os.path.join(self.base, table, f"part={name}"))
            return fs.exists(hpath)
        return True

    def read(self, table: str, schema: str | StructType, newest_only: bool = False) -> DataFrame:
        """All committed rows of ``table``, or those of its newest part."""
        return self.rows(table, schema, list(self.committed().values())[-1 if newest_only else 0 :])

    def rows(self, table: str, schema: str | StructType, names: list[str]) -> DataFrame:
        """The rows of ``table`` in some parts."""
        if not names:
            return self.spark.createDataFrame([], schema)
        folder = os.path.join(self.base, table)
        reader = self.spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*[os.path.join(folder, f"part={name}") for name in names]).drop("part")
