"""Choose the documents that look most like a target set, by importance resampling over hashed features.

Features are all runs of one to three words; each falls into one of 10,000 buckets.  A
bucket gains when it is more frequent in the target texts than in the corpus, and a
document weighs the sum of its features' gains.

Weights come from bit-sliced counts.  Bit k of a document's 10,000 bucket counts forms a
plane of 10,000 bits, and the gains, in two's complement, form planes too.  The bits that a
count plane and a gain plane share, counted and multiplied by their powers of two, add up
to the exact weight.  Gumbel noise from the document's id turns the order by weight into
a draw without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.textscan import text_chunks, word_bytes, words
from courtline.plans.storage import shared_dir

BUCKETS, RUN_WORDS = 10_000, 3
#: The share of documents drawn, in percent, and the words a document needs to take part.
DRAW_PERCENT, LEAST_WORDS = 5, 20
SEED = 42
#: Documents whose planes are built at once.
BLOCK_DOCS = 128

#: Words are runs of a-z, 0-9 and everything beyond ASCII, after A-Z became lower case.
_LETTERS = word_bytes({*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Words beyond this length are hashed one by one.
_SHORT = 48


def _crc_tables() -> np.ndarray:
    """Row 0 maps a byte to its CRC-32 remainder; row k + 1 and its three sisters shift a remainder by 2**k bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
    shift = np.array([step[(1 << k) & 255] ^ ((1 << k) >> 8) for k in range(32)], np.uint32)  # one zero byte, for each bit
    tables = [step]
    for _ in range(31):
        for byte in range(4):
            table = np.zeros(256, np.uint32)
            for bit in range(8):
                table[(np.arange(256) >> bit) & 1 == 1] ^= shift[8 * byte + bit]
            tables.append(table)
        shift = _shifted(shift, tables[-4:])
    return np.array(tables)


def _shifted(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][values & 255] ^ tables[1][(values >> 8) & 255] ^ tables[2][(values >> 16) & 255] ^ tables[3][values >> 24]


_TABLES = _crc_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings, from those of both and the length of the second."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        moved = (length >> bit) & 1 == 1
        first = np.where(moved, _shifted(first, _TABLES[4 * bit + 1 : 4 * bit + 5]), first)
    return first ^ second


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _SHORT + 1), kind="stable")
    at, state = starts[order], np.full(len(starts), 0xFFFFFFFF, np.uint32)
    longer = len(starts) - np.cumsum(np.bincount(np.minimum(sizes, _SHORT + 1), minlength=_SHORT + 2))
    for place in range(min(_SHORT, int(sizes.max(initial=0)))):
        part = state[: longer[place]]
        part[:] = _TABLES[0][(part ^ data[at[: longer[place]] + place]) & 255] ^ (part >> 8)
    out = np.empty(len(starts), np.uint32)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    for number in order[: longer[_SHORT]].tolist():
        out[number] = zlib.crc32(data[starts[number] : ends[number]])
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every feature, in the order of the texts, and the number of words of each text."""
    data = _LOWER[data]
    starts, ends, first = words(data, offsets, _LETTERS)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    left = np.repeat(first[1:], n_words) - np.arange(len(starts))
    word = word_crcs(data, starts, ends)
    space = np.full(len(word), zlib.crc32(b" "), np.uint32)
    spaced, sizes = joined_crc(space, word, ends - starts), ends - starts + 1
    run, texts, buckets = word, [text], [word % BUCKETS]
    for size in range(2, run_words + 1):
        run = joined_crc(run[: len(run) - 1], spaced[size - 1 :], sizes[size - 1 :])
        whole = left[: len(run)] >= size
        texts.append(text[: len(run)][whole])
        buckets.append(run[whole] % BUCKETS)
    text, bucket = np.concatenate(texts), np.concatenate(buckets).astype(np.int64)
    order = np.argsort(text, kind="stable")
    return text[order], bucket[order], n_words


def bucket_counts(docs: DataFrame) -> DataFrame:
    """bucket and n, its features in the column ``text`` of all rows; buckets without features are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                total += np.bincount(feature_buckets(data, offsets)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 0")


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket: 1000 times the logarithm of its smoothed frequency in ``target`` against ``corpus``, rounded down."""
    found = []
    for texts in (target, corpus):
        counts = np.zeros(BUCKETS, np.int64)
        for row in bucket_counts(texts).collect():  # a row for each bucket at most
            counts[row.bucket] = row.n
        found.append(counts)
    (t, s), (all_t, all_s) = found, (int(counts.sum()) for counts in found)
    return np.floor(1000 * np.log((t + 1) * float(all_s + BUCKETS) / ((s + 1) * float(all_t + BUCKETS)))).astype(np.int64)


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of rows of numbers: (bit, row, 64-bit words)."""
    flags = (values[None] >> np.arange(bits)[:, None, None]) & 1 == 1
    packed = np.packbits(flags, axis=2, bitorder="little")
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


class GainPlanes:
    """Gains as bit planes in two's complement; the last one holds the signs."""

    def __init__(self, gains: np.ndarray):
        bits = max(int(np.abs(gains).max(initial=0)).bit_length(), 1) + 1
        self.planes = _planes(gains[None], bits)[:, 0]
        self.worth = [1 << k for k in range(bits - 1)] + [-(1 << (bits - 1))]

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """The exact sum of count times gain, for each row of bucket counts."""
        out = np.zeros(len(counts), np.int64)
        for power, plane in enumerate(_planes(counts, int(counts.max(initial=0)).bit_length())):
            for gains, worth in zip(self.planes, self.worth):
                out += np.bitwise_count(plane & gains).sum(1, dtype=np.int64) * (worth << power)
        return out


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row."""
    planes = docs.sparkSession.sparkContext.broadcast(GainPlanes(gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                text, bucket, n_words = feature_buckets(data, offsets)
                size = len(n_words)
                weights, cuts = np.zeros(size, np.int64), np.searchsorted(text, np.arange(size + 1))
                for at in range(0, size, BLOCK_DOCS):
                    end = min(size, at + BLOCK_DOCS)
                    own = slice(cuts[at], cuts[end])
                    counts = np.bincount((text[own] - at) * BUCKETS + bucket[own], minlength=(end - at) * BUCKETS)
                    weights[at:end] = planes.value.weights(counts.astype(np.int32).reshape(-1, BUCKETS))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, size), *map(pa.array, (n_words, np.diff(cuts), weights))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh all rows and draw ``percent`` of those with enough words: doc_id, n_features, weight, score and rank.

    ``docs`` needs doc_id and text, ``target`` text; other columns are ignored.  A null text
    has no words.  The rank counts from 1 and is null for rows that are not drawn.
    Equal scores rank by doc_id, null ids last; rows that repeat an id each take a place.

    All rows that may be drawn are sorted by ranges of their score; a row's rank is its
    place in its range plus the sizes of the ranges before.
    """
    spark = docs.sparkSession
    shared_dir(spark)  # the checkpoint needs it
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = document_weights(docs, bucket_gains(docs, target)).withColumn("score", score)
    able = F.col("n_words") >= least_words
    order = [F.when(able, F.col("score")).desc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The place holds the number of the range in its upper bits and the row's place in it in the lower 33.
    ranges = placed.groupBy(F.shiftright("place", 33).alias("of_range")).agg(F.count("*").alias("rows"), F.count_if(able).alias("able"))
    everything = Window.orderBy("of_range")
    starts = ranges.select(
        "of_range",
        (F.sum("rows").over(everything) - F.col("rows")).alias("before"),
        F.floor(F.sum("able").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * percent / 100).alias("drawn"),
    )
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("of_range")).select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank")
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts and draw the top of them."""
    return resampled(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
