"""Streaming fold of odds polls into quote history and the latest price per series.

Every micro-batch adds one part (see ``courtline.plans.parts``) to four tables::

    history   quotes, partitioned by UTC day of last_update
    latest    the newest snapshot per series among the part's new quotes
    open      the documents of the newest poll, which may still be incomplete
    landed    record ids of that poll's snapshots that history holds already

Polls arrive in order of ``fetched_at``, but a batch may end inside one.  Which
response of a poll counts is only known once all of it has arrived, so the
newest poll stays open: its documents are carried to the next batch and its
quotes are worked out when a reader asks.  All other polls are final; the
snapshots whose record id history lacks are added to it.  Each batch looks once
at the days of history that it touches, for the final polls and for the open one,
so readers need no history to tell what is new.  A batch that stops midway leaves
no part, and one that runs again after its part is complete does nothing, so
neither boundaries nor stops change the result.

"Newest" is ``max(struct(last_update, record_id, ...))``, which is associative:
the current latest quote of a series is the max over all parts, and a late poll
with an older ``last_update`` never replaces it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.snapshots import SERIES_KEY, latest_quotes, newest_quotes
from courtline.plans.landing import STORED_QUOTES, new_quote_rows, stored_record_ids, write_quote_history
from courtline.plans.parts import PartLog
from courtline.sources import feeds
from courtline.sources.schemas import TABLE_SCHEMAS
from courtline.streaming.ingest import file_stream

RECORD_IDS = "odds_record_id string"
LATEST_PAYLOAD = ["last_update", "odds_record_id", "price", "point", "home_team", "away_team", "commence_time"]


def _series_max(rows: DataFrame) -> DataFrame:
    return newest_quotes(rows).select(*SERIES_KEY, *LATEST_PAYLOAD)


class QuoteStreamJob:
    """Keeps quote history and the latest quote per series current from a stream of odds polls."""

    def __init__(self, spark: SparkSession, base: str, event_listings: DataFrame, zone: str = "America/New_York"):
        self.spark = spark
        self.base = base
        self.listings = event_listings
        self.zone = zone
        self.parts = PartLog(spark, base)

    def bootstrap(self, quotes: DataFrame) -> "QuoteStreamJob":
        """Seed history and the latest prices from already landed quotes (once per folder)."""
        if not self.parts.committed():
            empty = lambda schema: self.spark.createDataFrame([], schema)
            self._add(0, quotes, empty(TABLE_SCHEMAS["odds_documents"]), empty(RECORD_IDS))
        return self

    def _add(self, number: int, quotes: DataFrame, open_documents: DataFrame, landed: DataFrame) -> None:
        self.parts.add(
            number,
            {
                "history": lambda path: write_quote_history(quotes, path),
                "latest": _series_max(quotes).write.parquet,
                "open": open_documents.write.parquet,
                "landed": landed.write.parquet,
            },
        )

    def _stored(self) -> DataFrame:
        return self.parts.read("history", STORED_QUOTES)

    def _open_documents(self) -> DataFrame:
        return self.parts.read("open", TABLE_SCHEMAS["odds_documents"], newest_only=True)

    def _open_quotes(self) -> DataFrame:
        """Quotes of the newest poll that history lacks, as far as it has arrived."""
        documents = self._open_documents()
        if self.parts.newest_has("landed"):
            return new_quote_rows(self.parts.read("landed", RECORD_IDS, newest_only=True), documents, self.listings)
        # A part written before parts had this table.
        return new_quote_rows(self._stored(), documents, self.listings, quote_day=F.col("update_day"))

    def history(self) -> DataFrame:
        """All quotes, with those of the newest poll as far as it has arrived."""
        return self._stored().select(*feeds.QUOTE_COLUMNS).unionByName(self._open_quotes())

    def latest(self) -> DataFrame:
        """The latest quote per series, with local date, start time and matchup."""
        newest = _series_max(self._open_quotes())
        # The newest of each part's newest: the batch definition ranks these few rows per series.
        rows = self.parts.read("latest", newest.schema).unionByName(newest)
        return latest_quotes(rows, self.zone)

    def _fold(self, documents: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if number <= max(self.parts.committed(), default=-1):
            return
        arrived = self._open_documents().unionByName(documents).persist()
        newest = arrived.agg(F.max("fetched_at").alias("fetched_at"))
        open_polls = arrived.join(newest, "fetched_at", "left_semi").select("poll_id").distinct().persist()
        still_open = arrived.join(open_polls, "poll_id", "left_semi")
        landed = stored_record_ids(self._stored(), feeds.flatten_quotes(arrived), F.col("update_day")).persist()
        added = new_quote_rows(landed, arrived.join(open_polls, "poll_id", "left_anti"), self.listings).persist()
        of_open = feeds.flatten_quotes(still_open).select("odds_record_id").distinct()
        known = landed.unionByName(added.select("odds_record_id"))
        self._add(number, added, still_open, of_open.join(known, "odds_record_id", "left_semi"))
        for kept in (added, landed, open_polls, arrived):
            kept.unpersist()
        self._merge_parts()

    def _merge_parts(self) -> None:
        """Merge small parts, so that what a batch reads doesn't grow with the number of batches."""
        documents, latest = TABLE_SCHEMAS["odds_documents"], _series_max(self._stored()).schema
        rows = self.parts.rows
        self.parts.merge(
            {
                "history": lambda names, path: write_quote_history(rows("history", STORED_QUOTES, names).select(*feeds.QUOTE_COLUMNS), path),
                "latest": lambda names, path: _series_max(rows("latest", latest, names)).write.parquet(path),
                "open": lambda names, path: rows("open", documents, names[-1:]).write.parquet(path),
                "landed": lambda names, path: rows("landed", RECORD_IDS, names[-1:]).write.parquet(path),
            }
        )

    def run_available(self, polls: DataFrame) -> "QuoteStreamJob":
        q = (
            polls.writeStream.foreachBatch(self._fold)
            .option("checkpointLocation", os.path.join(self.base, "_checkpoints", "polls"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self


def odds_poll_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Odds poll documents read as a stream (one file or folder of polls)."""
    return file_stream(spark, path, TABLE_SCHEMAS["odds_documents"], max_files_per_trigger)
