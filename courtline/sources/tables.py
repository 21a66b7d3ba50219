"""Reading the landed tables.

A table directory holds one Parquet dataset per table, named
``<table>.parquet``.  Every read passes the declared schema, so column
pruning and filter push-down reach the Parquet scan and no type is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtline.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
