"""Poll folds run as streams equal the same folds run once in batch."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from courtline.operators.snapshots import latest_quotes
from courtline.plans.parts import PartLog
from courtline.sources.tables import read_table
from courtline.streaming.quotes import QuoteStreamJob, odds_poll_stream


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _polls_by_file(spark, root, folder):
    """Write each poll's odds documents as its own file, in poll order (one file per poll)."""
    odds = read_table(spark, root, "odds_documents")
    polls = sorted(r.poll_id for r in odds.select("poll_id").distinct().collect())
    os.makedirs(folder)
    for i, poll in enumerate(polls):
        part = os.path.join(folder, f"_poll{i:04d}")
        odds.filter(F.col("poll_id") == poll).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(part, f), os.path.join(folder, f"poll{i:04d}.parquet"))
    return len(polls)


def _one_poll_twice(spark, root):
    """A made-up poll that answered both ways: its bulk response, and the same with other prices per event."""
    odds = read_table(spark, root, "odds_documents").filter("request = 'bulk' and size(bookmakers) > 0")
    poll = odds.agg(F.max("poll_id")).first()[0]
    bulk = odds.filter(F.col("poll_id") == poll)
    renamed = F.transform("bookmakers", lambda b: b.withField("key", F.lit("made_up_book")))
    return bulk, bulk.withColumn("request", F.lit("event")).withColumn("bookmakers", renamed)


def test_readers_of_the_latest_quotes_need_no_history(spark, sf001, scratch, monkeypatch):
    """Which quotes of the open poll are new was settled with its batch; only older parts need a look at history."""
    job = QuoteStreamJob(spark, os.path.join(scratch, "job"), read_table(spark, sf001, "event_listings"))
    job.bootstrap(read_table(spark, sf001, "quotes"))
    job.run_available(odds_poll_stream(spark, os.path.join(sf001, "odds_documents.parquet")))
    looks_at_history = lambda table: any("/history/" in file for file in table.inputFiles())
    latest = job.latest()
    assert not looks_at_history(latest)
    monkeypatch.setattr(PartLog, "newest_has", lambda self, table: False)
    assert looks_at_history(job.latest())
    _same(job.latest(), latest)
