"""Find and remove benchmark passages in training documents with an FM-index for each shard.

The phrases to look for are all windows of ten consecutive words of the benchmark's
items.  A task turns each Arrow batch, its shard, into a sequence of word numbers and
indexes that: suffix array, Burrows-Wheeler transform, a wavelet matrix for ranks, and
every sixteenth suffix position.  All phrases are then searched backwards at once, their
places are found by walking to the next sampled position, and overlapping places are
merged into spans.

Words that no item has can't be part of a phrase.  They only separate, so the shard's
sequence keeps runs of known words that are long enough for the shortest phrase, and is
usually far shorter than its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.textscan import byte_hasher, covered, runs_of, text_chunks, word_bytes, words

WINDOW_WORDS = 10
#: Items are searched in blocks of at most this many words (one item at least), so that what is broadcast stays small.
BLOCK_WORDS = 2_000_000

#: Words are runs of a-z, 0-9 and everything beyond ASCII, after A-Z became lower case.
LETTERS = word_bytes({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SEPARATOR = 1  # 0 ends the sequence


class WaveletMatrix:
    """Ranks and symbols of a sequence, one bit plane for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.planes.append((bit, packed, counts, len(ones) - int(ones.sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    @staticmethod
    def _ones(packed: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return counts[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        begin = np.zeros(len(at), np.int64)
        for bit, packed, counts, zeros in self.planes:
            one = (symbols >> bit) & 1 == 1
            a, b = self._ones(packed, counts, begin), self._ones(packed, counts, at)
            begin, at = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, at - b)
        return at - begin

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        out = np.zeros(len(at), np.int64)
        for bit, packed, counts, zeros in self.planes:
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(packed, counts, at)
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return out


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length they are sorted by."""
    rank, length = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[: max(0, len(rank) - length)] = rank[length:] + 1
        key = rank * (len(rank) + 1) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if rank[order[-1]] == len(rank) - 1:
            return order
        length *= 2


class FMIndex:
    """Counts and places of phrases in a sequence of symbols from 1 on."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        symbols = np.r_[symbols, 0].astype(np.int64)
        order = suffix_array(symbols)
        self.size = len(symbols)
        self.before = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.matrix = WaveletMatrix(symbols[order - 1], max(1, int(symbols.max()).bit_length()))
        self.sampled = order % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each phrase (a row of equally many symbols), as ranges of their order."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.flatnonzero((phrases < len(self.before) - 1).all(1))
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, column]
            low[live] = self.before[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.matrix.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions at which suffixes start: step back until one is sampled."""
        out, steps, open_rows, rows = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows.copy()
        while len(open_rows):
            done = self.sampled[rows]
            out[open_rows[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            open_rows, rows, steps = open_rows[~done], rows[~done], steps + 1
            symbol = self.matrix.symbol(rows)
            rows = self.before[symbol] + self.matrix.rank(symbol, rows)
        return out


class Phrases:
    """The distinct windows of some items, as numbers of their words."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int = WINDOW_WORDS):
        hashes, sizes = [], []
        for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
            data = _LOWER[data]
            starts, ends, first = words(data, offsets, LETTERS)
            hashes.append(byte_hasher(data).runs(starts, ends))
            sizes.append(np.diff(first))
        self.words, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words >> np.uint64(44)] = True
        owners: dict[tuple[int, ...], set[str]] = {}
        numbers, end = (numbers + _SEPARATOR + 1).tolist(), 0
        for item_id, size in zip(item_ids, np.concatenate([[], *sizes]).astype(int).tolist()):
            own, end = numbers[end : end + size], end + size
            for at in range(max(1, size - window + 1) if size else 0):
                owners.setdefault(tuple(own[at : at + window]), set()).update([] if item_id is None else [item_id])
        #: For each length: the phrases and the items that have them.
        self.by_length = {
            length: (np.array([p for p in owners if len(p) == length], np.int64), [owners[p] for p in owners if len(p) == length])
            for length in sorted({*map(len, owners)})
        }

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; the separator for words that no item has."""
        out = np.full(len(hashes), _SEPARATOR, np.int64)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.words, hashes[likely]), max(0, len(self.words) - 1))
        known = self.words[at] == hashes[likely] if len(self.words) else np.zeros(0, bool)
        out[likely[known]] = at[known] + _SEPARATOR + 1
        return out

    def find(self, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """(hit, items): flags of the words inside any phrase, and the items that each text has phrases of.

        ``numbers`` are the words of a shard, ``first`` the number of each text's first word.
        """
        hit, items = np.zeros(len(numbers), bool), [set() for _ in first[1:]]
        if not self.by_length:
            return hit, items
        # Runs of known words, each followed by a separator, which also parts texts.
        border = np.zeros(len(numbers) + 1, bool)
        border[first] = True
        known = numbers != _SEPARATOR
        begins = np.flatnonzero(known & (border[:-1] | ~np.r_[False, known[:-1]]))
        ends = np.flatnonzero(known & (border[1:] | ~np.r_[known[1:], False])) + 1
        long = ends - begins >= min(self.by_length)
        begins, sizes = begins[long], (ends - begins)[long] + 1
        if not len(begins):
            return hit, items
        place = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        symbols = np.append(numbers, _SEPARATOR)[place]
        symbols[np.cumsum(sizes) - 1] = _SEPARATOR
        index = FMIndex(symbols)
        for length, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            phrase = np.repeat(np.arange(len(phrases)), counts)
            at = place[index.locate(np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts))]
            hit |= covered(len(numbers), at, at + length)
            text = np.searchsorted(first, at, "right") - 1
            for row, number in np.unique(np.stack([text, phrase], 1), axis=0).tolist():
                items[row] |= owners[number]
        return hit, items


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """The benchmark's phrases, broadcast in blocks of bounded size."""
    blocks, ids, texts, size = [], [], [], 0
    context = benchmark.sparkSession.sparkContext
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if ids and size + len(text) // 2 > block_words:
            blocks.append(context.broadcast(Phrases(ids, texts, window)))
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text) // 2 + 1
    return [*blocks, context.broadcast(Phrases(ids, texts, window))]


def _search(texts: pa.Array, blocks: list[Broadcast]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray, list[set[str]]]]:
    """(first word of each text, hit words, items of each text) of a shard, and the byte spans of its words."""
    spans, hashes, lengths = [], [], []
    for _, data, offsets in text_chunks(texts):
        data = _LOWER[data]
        starts, ends, first = words(data, offsets, LETTERS)
        hashes.append(byte_hasher(data).runs(starts, ends))
        origin = np.repeat(offsets[:-1], np.diff(first))
        spans.append(np.stack([starts - origin, ends - origin]))
        lengths.append(np.diff(first))
    first = np.r_[0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))]
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    hit, items = np.zeros(len(hashes), bool), [set() for _ in first[1:]]
    for block in blocks:
        more, found = block.value.find(block.value.numbers(hashes), first)
        hit |= more
        items = [a | b for a, b in zip(items, found)]
    return first, hit, items, np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1)


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each document: doc_id, n_words, n_hit (words inside a benchmark phrase) and items (their sorted ids, as text).

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  An item with fewer words than a
    window is one phrase; null or wordless items have none, null texts no words.  Items
    that repeat an id count once, and one without an id marks words but isn't listed.
    """
    blocks = phrase_blocks(benchmark, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, hit, items, _ = _search(batch.column(1), blocks)
            n_hit = np.diff(np.r_[0, np.cumsum(hit)][first])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(n_hit), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, n_words long, n_hit long, items array<string>")


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` with every benchmark passage cut out of their column ``text``; other columns stay."""
    blocks = phrase_blocks(benchmark, window)
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, hit, _, (starts, ends) = _search(batch.column(at), blocks)
            texts = batch.column(at).to_pylist()
            for row in np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit)][first])).tolist():
                words_of, text, kept = slice(first[row], first[row + 1]), texts[row].encode(), 0
                parts = []
                for a, b in zip(*(x.tolist() for x in runs_of(hit[words_of]))):
                    parts.append(text[kept : starts[words_of][a]])
                    kept = ends[words_of][b - 1]
                texts[row] = b"".join([*parts, text[kept:]]).decode()
            columns = [pa.array(texts, pa.string()) if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(cut, docs.schema)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_words(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
