"""Removal of long byte strings that occur more than once in the corpus.

Column-wise construction sorts a collection of texts by adding one symbol of
every text each round, from the last column to the first, while it keeps the
order of the suffixes and the length of the prefix that neighbours share.  Over
whole documents that takes as many rounds as the longest document has bytes,
and texts that share a passage hold it at different columns.  So the texts are
cut and aligned first:

1. Each window of ``window`` bytes is represented by its smallest short string,
   the anchor; equal windows have the same anchor at the same place.  A
   count-min sketch drops anchors that occur once.
2. For each place of a repeated anchor, the windows it represents form one
   neighbourhood of under twice the window's length, aligned at the anchor.
   Equal neighbourhoods collapse into one.
3. Each neighbourhood travels under its anchor with the bytes before it, and again
   under its anchor with the bytes after it, half of what a window has besides the
   anchor.  Equal windows agree in one of the two, so a common line doesn't bring
   all its places together.  The column-wise rounds run over these groups: a window occurs elsewhere exactly if a neighbour in the
   order shares its first ``window`` bytes.  The number of rounds is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.passages import keyed, span_arrays, with_spans
from courtline.llm.sketch import repeated_keys
from courtline.llm.textscan import byte_hasher, covered, fits, mix, runs_of, sliding, text_chunks

WINDOW_BYTES = 400
ANCHOR_BYTES = 32
#: Distinct neighbourhoods that the rounds sort at once; an anchor's own stay together.
BLOCK_ROWS = 16_384

_PLACE = np.uint64((1 << 31) - 1)
_END = 256


def _neighbourhoods(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(key, place, first, last): each anchor's hash and position, and the first and last window it represents."""
    at = np.arange(max(0, len(data) - anchor + 1))
    hashes = byte_hasher(data).runs(at, at + anchor)
    ranked = (hashes & ~_PLACE) | at.astype(np.uint64)  # the leftmost of equal anchors
    smallest = sliding(ranked, window - anchor + 1)
    starts = np.flatnonzero(fits(offsets, window, len(data))[: len(smallest)])
    places = (smallest[starts] & _PLACE).astype(np.int64)
    change = np.r_[True, places[1:] != places[:-1]][: len(places)]
    last = np.r_[change[1:], True][: len(places)]
    return hashes[places[change]], places[change], starts[change], starts[last]


def anchor_keys(texts: pa.Array, window: int, anchor: int) -> np.ndarray:
    """The anchors of all windows of the texts, once for each place."""
    return np.concatenate([np.zeros(0, np.uint64), *(_neighbourhoods(d, o, window, anchor)[0] for _, d, o in text_chunks(texts))])


def _slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The byte strings between starts and stops."""
    ends = np.cumsum(stops - starts)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - (stops - starts)), stops - starts)
    offsets = np.r_[0, ends].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])])


_CANDIDATES = "anchor long, around binary, place int, doc_id long, text_key long, start int, windows int, settled boolean"
_CANDIDATE_NAMES = [x.split()[0] for x in _CANDIDATES.split(", ")]
_SPANS = "doc_id long, text_key long, start int, stop int"


def _candidates(batch: pa.RecordBatch, repeated, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The neighbourhoods of repeated anchors; of equal ones in a batch only the first carries its bytes."""
    ids, keys, texts = batch.columns
    found, half = [], (window - anchor) // 2
    for row, data, offsets in text_chunks(texts):
        key, place, first, last = _neighbourhoods(data, offsets, window, anchor)
        use = repeated(key)
        key, place, first, last = (x[use] for x in (key, place, first, last))
        text = np.searchsorted(offsets, first, "right") - 1
        around = _slices(data, first, last + window)
        hasher, end = byte_hasher(data), place + anchor
        has_left, has_right = place - first >= half, last + window - end >= half
        left = mix(key + hasher.runs(np.where(has_left, place - half, place), place))
        right = mix(key - hasher.runs(end, np.where(has_right, end + half, end)))
        found.append((key, around, place - first, text + row, first - offsets[text], last - first + 1, left, right, has_left, has_right))
    if not found:
        return
    key, place, row, start, windows, left, right, has_left, has_right = (np.concatenate([x[i] for x in found]) for i in (0, *range(2, 10)))
    around = pa.chunked_array([x[1] for x in found]).combine_chunks()
    codes = np.asarray(around.dictionary_encode().indices)
    _, begin, inverse, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(codes), bool)
    leads[begin] = True
    settled = counts[inverse] > 1
    # The others only report their span; spread them so that no partition gets them all.
    key = np.where(leads, left, key + np.arange(len(key), dtype=np.uint64))
    around = pc.if_else(pa.array(leads), around, pa.scalar(None, pa.large_binary())).cast(pa.binary())
    by_left, by_right = ~leads | has_left, leads & has_right
    for use, key in ((by_left, key), (by_right, right)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), around, pa.array(place.astype(np.int32)), ids.take(pa.array(row)), keys.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(settled)],
            _CANDIDATE_NAMES,
        ).filter(pa.array(use))


def repeated_starts(columns: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Which columns of each text start a string of ``window`` symbols that another text of its group has there too.

    ``columns`` has a row for each column and a column for each text; _END marks
    places outside a text.  Texts are given in the order of ``group``.
    """
    width, size = columns.shape
    order, common = np.arange(size), np.zeros(size + 1, np.int32)
    out = np.zeros((size, width - window + 1), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order].astype(np.int64)  # the transform: what stands before each suffix
        key = group[order] * (_END + 1) + symbols
        moved = np.argsort(key, kind="stable")
        before, after = moved[:-1], moved[1:]
        same = np.flatnonzero((key[before] == key[after]) & (symbols[after] < _END))
        # What two suffixes share is the least that neighbours between them shared, and the new symbol.
        between = np.stack([before[same] + 1, after[same] + 1], 1).ravel()
        least = np.minimum.reduceat(common, between)[::2] if len(same) else np.zeros(0, np.int32)
        common = np.zeros(size + 1, np.int32)
        common[same + 1] = least + 1
        order = order[moved]
        if column < out.shape[1]:
            long = common >= window
            out[order[long[:-1] | long[1:]], column] = True
    return out


def _settle(table: pa.Table, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The repeated spans of some anchors' neighbourhoods, all of each anchor's at once."""
    anchors, around, place, ids, keys, start, windows, settled = (c.combine_chunks() for c in table.columns)
    start, windows, whole = np.asarray(start), np.asarray(windows), np.array(settled)
    holds = np.flatnonzero(np.asarray(around.is_valid()))
    encoded = around.take(pa.array(holds)).dictionary_encode()
    # A neighbourhood may come under both of its keys; only one of another place under the same key is a copy.
    _, under = np.unique(np.asarray(anchors)[holds], return_inverse=True)
    _, begin, codes, counts = np.unique(under * (len(holds) + 1) + np.asarray(encoded.indices), return_index=True, return_inverse=True, return_counts=True)
    whole[holds] |= counts[codes] > 1
    leads = holds[begin]
    _, group, members = np.unique(np.asarray(anchors)[leads], return_inverse=True, return_counts=True)
    open_groups = np.bincount(group, ~whole[leads], len(members)) > 0
    pick = np.flatnonzero((members > 1)[group] & open_groups[group])
    pick = pick[np.argsort(group[pick], kind="stable")]
    span_row, span_start, span_stop = [np.flatnonzero(whole)], [start[whole]], [start[whole] + windows[whole] - 1 + window]
    place, borders = np.asarray(place), np.flatnonzero(np.diff(group[pick], prepend=-1))
    while len(pick):
        cut = borders[borders >= BLOCK_ROWS]
        size = int(cut[0]) if len(cut) else len(pick)
        rows = leads[pick[:size]]
        columns = np.full((2 * window - anchor, size), _END, np.uint16)
        shift = window - anchor - place[rows]
        for k, (row, at) in enumerate(zip(rows.tolist(), shift.tolist())):
            text = np.frombuffer(around[row].as_buffer(), np.uint8)
            columns[at : at + len(text), k] = text
        hits = repeated_starts(columns, group[pick[:size]], window)
        for k in np.flatnonzero(hits.any(1) & ~whole[rows]):
            row = rows[k]
            a, b = runs_of(hits[k, shift[k] : shift[k] + windows[row]])
            span_row.append(np.full(len(a), row))
            span_start.append(start[row] + a)
            span_stop.append(start[row] + b - 1 + window)
        pick, borders = pick[size:], borders[borders >= size] - size
    row = pa.array(np.concatenate(span_row))
    yield pa.RecordBatch.from_arrays(
        [ids.take(row), keys.take(row), pa.array(np.concatenate(span_start).astype(np.int32)), pa.array(np.concatenate(span_stop).astype(np.int32))],
        ["doc_id", "text_key", "start", "stop"],
    )


def _without_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, span_starts, span_stops = batch.columns
        for at, data, offsets in text_chunks(texts):
            rows = slice(at, at + len(offsets) - 1)
            gone = covered(len(data), *span_arrays(span_starts, span_stops, rows, offsets[:-1]))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, begins))
            sizes = np.diff(offsets)
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes - removed)].astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [ids[rows], *(pa.array(x.astype(np.int64)) for x in (sizes, removed, spans)), kept.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def drop_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Remove every byte of a string of ``window`` bytes that also starts anywhere else in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    count as UTF-8 bytes, strings don't cross texts, and they are judged on the
    texts as given.  All places of a repeated string go, the first included,
    also when both lie in one text or overlap.  Returns one row for each row of
    ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the bytes that stay.  A null text is empty; rows that repeat a doc_id
    or have none are compared like any others.
    """
    texts = keyed(docs)
    repeated = repeated_keys(texts, lambda column: anchor_keys(column, window, anchor))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _candidates(batch, repeated.value, window, anchor)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = np.asarray(batch.column(0))
            last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if sum(map(len, held)) >= BLOCK_ROWS and (last or held[-1].column(0)[-1] != batch.column(0)[0]):
                yield from _settle(pa.Table.from_batches([*held, batch[:last]]), window, anchor)
                held, batch = [], batch[last:]
            if len(batch):
                held.append(batch)
        if held:
            yield from _settle(pa.Table.from_batches(held), window, anchor)

    spans = texts.mapInArrow(candidates, _CANDIDATES).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(settle, _SPANS)
    return with_spans(texts, spans).mapInArrow(_without_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document: bytes, bytes and runs removed as repeated strings, and a digest of what stays."""
    kept = drop_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
