"""Mix the sources of a corpus to target weights, by whole documents.

Each row gets a random key that depends on its content alone, so reruns agree.
In key order, a source's documents are a random permutation, and the mix is a
prefix of it: whole epochs first, then the documents up to the key where the
budget ends.  That key comes from distributed prefix sums in two levels: sizes
are summed by ranges of the key, the range where the budget ends is found from
the running sums of the ranges, and only its rows are sorted one by one.  No
task ever sorts a whole source, and texts are never shuffled: a row is chosen
by comparing its key with its source's.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans.storage import write_and_read

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: A source is repeated this many times at most; what it can't give, the others share.
MAX_EPOCHS = 3
#: Rows that one range of keys holds on average, over all sources.
RANGE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Runs of anything but the space and the control characters tab to carriage return; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "\u0001")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total size out among the sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row for each source: source, source_size.  The sources fill
    up in the order of their limit for each unit of weight.  Running sums tell for
    each one whether it is full once those before it are: then it stops at its
    limit, and the others share what is left by weight.  Returns source,
    source_size and target.
    """
    by_limit = Window.orderBy("fill", "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("limit", max_epochs * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
        .withColumn("full", F.col("fill") <= F.col("level"))
        # The level falls from one source to the next once the first isn't full.
        .withColumn("share", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("share") * F.col("weight")).cast("double").alias("target"))
    )


def mix_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each source, how often the mix takes all of it and up to which key once more.

    ``rows`` has source, key and size.  Returns source, source_size, target, epochs
    and last_key (null: no document once more).
    """
    shift = 64 - max(1, (rows.count() // range_rows).bit_length())
    placed = rows.withColumn("range", F.shiftright("key", shift))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = (
        source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    rests = targets.where("rest > 0").select(F.col("source").alias("of_source"), "rest")
    # The one range of each source in which its budget ends.
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    ends = (
        sums.withColumn("before", before)
        .join(rests, F.col("source").eqNullSafe(F.col("of_source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
        .select("of_source", F.col("range").alias("of_range"), "before", "rest")
    )
    # A document is taken if at least half of it fits: so the sum ends as near the budget as whole documents allow.
    until = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = (
        placed.join(ends, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
        .withColumn("fits", until - F.col("size") / 2 <= F.col("rest"))
        .groupBy("of_source", "of_range")
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("in_range"))
        # If none of that range fits, the mix ends just below it.
        .select("of_source", F.coalesce("in_range", F.try_subtract(F.shiftleft("of_range", shift), F.lit(1))).alias("last_key"))
    )
    return targets.join(last, F.col("source").eqNullSafe(F.col("of_source")), "left").select("source", "source_size", "target", "epochs", "last_key")


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each row: row (a struct of all columns of ``docs``), size, source_size, target, copies.

    ``docs`` needs doc_id, text and source.  Size is counted in words.  A null source
    is a source of its own, the last by name; a null text has no words.  Rows that
    agree in doc_id and text share their key, and so their fate.  A source without
    any words has target 0.  An empty table gives an empty mix.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), "source", F.xxhash64("doc_id", "text").alias("key"), word_count(F.col("text")).alias("size")
    )
    plan = mix_plan(keyed.select("source", "key", "size"), weights, max_epochs).withColumnRenamed("source", "of_source")
    # Of a written table Spark knows the size: it broadcasts a small plan, and no text is shuffled by its source.
    plan = write_and_read(docs.sparkSession, plan, "mix-plan")
    once_more = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)).cast("long")
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "size", "source_size", "target", (F.col("epochs") + once_more).alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with the same columns."""
    copies = with_copies(docs, weights, max_epochs)
    return copies.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: its words, its source's words and target, and the words the mix takes from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(docs).select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
