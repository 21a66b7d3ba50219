"""Removal of long passages that an earlier document already has.

A passage is a window of consecutive words.  Two passes find the repeated ones
without grouping all windows of the corpus:

1. Every window is represented by the smallest hash among its short word runs.
   Neighbouring windows mostly share that run, and equal windows always do.  A
   count-min sketch over these runs shows which windows may occur twice.
2. Only those windows are grouped, by a 128-bit hash of all their words, and a
   window goes if a document with a smaller id has it too.

The sketch never counts too low, so no repeated window is lost.  A batch of
documents first settles what it can by itself and sends one document's windows
for each distinct window, so a passage that a third of the corpus shares
reaches its group once for each batch, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.sketch import repeated_keys
from courtline.llm.textscan import RunHasher, byte_hasher, covered, fits, mix, sliding, text_chunks, words

WINDOW_WORDS = 50
RUN_WORDS = 8

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_SECOND_BASE = 0xD1342543DE82EF95


def _smallest_runs(hashes: np.ndarray, first: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(runs, smallest, whole): the hash of the run at each word, the smallest in each window, and whether that window fits its text."""
    at = np.arange(max(0, len(hashes) - run + 1))
    runs = RunHasher(hashes).runs(at, at + run)
    runs[~fits(first, run, len(hashes))[: len(runs)]] = _NONE
    smallest = sliding(runs, window - run + 1)
    return runs, smallest, fits(first, window, len(hashes))[: len(smallest)]


def window_keys(texts: pa.Array, window: int, run: int) -> np.ndarray:
    """The runs that represent any window of the texts, once for each place."""
    found = [np.zeros(0, np.uint64)]
    for _, data, offsets in text_chunks(texts):
        starts, ends, first = words(data, offsets)
        runs, smallest, whole = _smallest_runs(byte_hasher(data).runs(starts, ends), first, window, run)
        if whole.any():
            margin = np.zeros(window - run, np.uint64)
            best = sliding(np.r_[margin, np.where(whole, smallest, np.uint64(0)), margin], window - run + 1, np.maximum)
            found.append(runs[best == runs])
    return np.concatenate(found)


_CANDIDATES = "high long, low long, doc_id long, text_key long, start int, stop int, settled boolean"


def _candidates(batch: pa.RecordBatch, repeated, window: int, run: int) -> pa.RecordBatch | None:
    """Windows of one batch that other documents may have, and the spans that the batch settles itself."""
    ids, keys, texts = batch.columns
    high, low, row, start = [], [], [], []
    for at, data, offsets in text_chunks(texts):
        starts, ends, first = words(data, offsets)
        hashes = byte_hasher(data).runs(starts, ends)
        _, smallest, whole = _smallest_runs(hashes, first, window, run)
        if not whole.any():
            continue
        change = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        maybe = np.repeat(repeated(smallest[change]), np.diff(np.r_[change, len(smallest)]))
        begin = np.flatnonzero(maybe & whole)
        high.append(RunHasher(hashes).runs(begin, begin + window))
        low.append(RunHasher(mix(hashes), _SECOND_BASE).runs(begin, begin + window))
        text = np.searchsorted(first, begin, "right") - 1
        row.append(text + at)
        start.append(begin - first[text])
    if not sum(map(len, row)):
        return None
    high, low, row, start = (np.concatenate(x) for x in (high, low, row, start))
    known = np.asarray(ids.is_valid())[row]
    high, low, row, start = (x[known] for x in (high, low, row, start))
    doc = np.asarray(ids.fill_null(0))[row]
    order = np.lexsort((doc, low, high))
    fresh = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])][: len(order)]
    settled = np.zeros(len(order), bool)
    settled[order] = doc[order] > doc[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    # Settled windows that follow one another become one span.
    done = np.flatnonzero(settled)
    begins = np.r_[True, (row[done][1:] != row[done][:-1]) | (start[done][1:] != start[done][:-1] + 1)][: len(done)]
    lasts = np.r_[begins[1:], True][: len(done)]
    stop = start + window
    stop[done[begins]] = start[done[lasts]] + window
    keep = np.sort(np.r_[np.flatnonzero(~settled), done[begins]])
    columns = [high.view(np.int64), low.view(np.int64), doc, np.asarray(keys)[row], start.astype(np.int32), stop.astype(np.int32), settled]
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["high", "low", "doc_id", "text_key", "start", "stop", "settled"])


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, text: a row is known by its id and a hash of its text, so repeated ids do no harm."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join the removal spans (doc_id, text_key, start, stop) of each row back to its text, as the array ``spans``."""
    lists = spans.groupBy(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_key")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("span_doc")) & (F.col("text_key") == F.col("span_key")), "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")
    )


def span_arrays(starts: pa.Array, stops: pa.Array, rows: slice, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of some rows as positions in their chunk; ``base`` holds each row's first position."""
    a, b = starts[rows], stops[rows]
    shift = np.repeat(base, np.asarray(a.value_lengths().fill_null(0)))
    return np.asarray(a.flatten()).astype(np.int64) + shift, np.asarray(b.flatten()).astype(np.int64) + shift


def _without_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, span_starts, span_stops = batch.columns
        for at, data, offsets in text_chunks(texts):
            rows = slice(at, at + len(offsets) - 1)
            starts, ends, first = words(data, offsets)
            gone = covered(len(starts), *span_arrays(span_starts, span_stops, rows, first[:-1]))
            kept = np.flatnonzero(~gone)
            text = np.searchsorted(first, kept, "right") - 1
            inner = kept[:-1][text[1:] == text[:-1]]  # a kept word of the same text follows, and so a separator
            out, stay = data.copy(), covered(len(data), starts[kept], ends[kept])
            out[ends[inner]], stay[ends[inner]] = 0x20, True
            sizes = np.r_[0, np.cumsum(stay)][offsets]
            total = np.r_[0, np.cumsum(gone)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids[rows],
                    pa.array(np.diff(first).astype(np.int64)),
                    pa.array(np.diff(total[first]).astype(np.int64)),
                    pa.LargeStringArray.from_buffers(len(sizes) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(out[stay])).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Remove every word that lies in a window which also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Windows
    are judged on the texts as given, not on what is left of them.  Returns one
    row for each row of ``docs``: doc_id, n_words, n_removed and kept_text, the
    words that stay, joined by single spaces.  A null text has no words; texts
    shorter than a window stay whole; rows that repeat a doc_id don't remove
    each other; a row with a null doc_id keeps its text and removes nothing.
    """
    texts = keyed(docs)
    repeated = repeated_keys(texts, lambda column: window_keys(column, window, run))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (found := _candidates(batch, repeated.value, window, run)) is not None:
                yield found

    same = Window.partitionBy("high", "low")
    spans = (
        texts.mapInArrow(candidates, _CANDIDATES)
        .withColumn("smallest", F.min("doc_id").over(same))
        .where(F.col("settled") | (F.col("doc_id") > F.col("smallest")))
    )
    return with_spans(texts, spans).mapInArrow(_without_words, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: words, words removed as repeated passages, and a digest of what stays."""
    kept = drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
