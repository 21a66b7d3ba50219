"""A Spark session configured for courtline jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "courtline",
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: str = "128m",
) -> SparkSession:
    """Session with UTC time, adaptive execution and skew-join handling on.

    Adaptive execution re-plans at stage boundaries from measured sizes:
    it coalesces small shuffle partitions toward ``advisory_partition_bytes``,
    splits skewed ones (one event or game may hold a large share of all rows)
    and turns a join into a broadcast join only when the measured side is
    under the broadcast threshold.  On a cluster, leave ``shuffle_partitions``
    high (a few times the executor cores, or total shuffle bytes / 128 MB)
    and let coalescing shrink what is small; in local tests pass the core
    count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
