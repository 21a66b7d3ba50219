"""Where jobs write, and how marts are laid out on disk.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder Spark uses to cut lineage), each
run in a fresh sub-folder, so a table is never overwritten while it is read
and an executor lost mid-write never leaves a half-written target visible.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When none is configured and Spark runs in local mode (tests, a laptop),
    a private temporary folder is created and registered; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="courtline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "courtline", name, uuid.uuid4().hex)


def write_mart(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a mart as Parquet, one folder per ``partition_by`` value, rows sorted within files.

    Rows are range-partitioned on (partition column, sort columns): Spark
    samples the data to cut ranges of similar size, so a small day lands in
    one task (one file) while a very large day is split across several
    tasks instead of one, and each file holds a contiguous, sorted key range,
    which keeps Parquet min/max statistics selective on the sort columns.
    """
    out = df
    if partition_by:
        out = out.repartitionByRange(partition_by, *sort_by).sortWithinPartitions(partition_by, *sort_by)
        out.write.mode(mode).partitionBy(partition_by).parquet(path)
    else:
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode(mode).parquet(path)


def read_mart(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> DataFrame:
    """Read a written mart back with its declared column order and types."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a mart under a fresh path and return the written table."""
    path = fresh_path(spark, name)
    write_mart(df, path, partition_by, sort_by)
    return read_mart(spark, path, df.schema, partition_by)
