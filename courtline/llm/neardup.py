"""Groups of near-duplicate documents by the probability Jaccard similarity of their word shingles.

1. Exact copies collapse into one text.
2. ProbMinHash: every distinct shingle of a text sends arrivals of a Poisson process
   whose rate is the shingle's count; each arrival falls into a random register, and a
   register keeps its earliest one.  A shingle stops once its time is later than all
   registers' (early termination).  Two texts agree in a register with a probability that
   is their probability Jaccard similarity.
3. Banding: texts that agree in all registers of a band share a bucket.  Each member of
   a bucket is compared with the bucket's centre, the member that meets most texts in
   all its buckets.  That connects most copies with n comparisons for n texts.
4. Members that stay apart from the centre may still be alike among themselves or to
   other members.  All these pairs are checked by sketches, one bit for each of many
   more registers.  Longer bands would not do: texts of similarity 0.7 would still meet about
   as often as there are pairs.  Only pairs with close sketches have their texts compared.
5. A comparison computes the similarity exactly from the two texts.  Groups are the
   connected components of the links that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.textscan import SPACED, RunHasher, byte_hasher, mix, text_chunks, words
from courtline.plans.storage import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 32, 5
#: Sketches of a pair at the threshold differ in so many standard deviations more bits than expected with a probability of 3 in a million.
SKETCH_BITS, SKETCH_MARGIN = 2048, 4.5
#: Members of a bucket whose sketches meet at once; larger buckets are cut, and each piece meets each.
PIECE = 1024

#: Links (two ids each) whose components one task may find: 16 MB.
TASK_LINKS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes with A-Z in lower case.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Arrivals drawn at once when few shingles are left.
_DRAWS = 1 << 16


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct shingles of each text, in that order.

    A text with fewer words than a shingle has one, of all its words.
    """
    data = _LOWER[data]
    starts, ends, first = words(data, offsets, SPACED)
    lengths = np.diff(first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    begin = np.arange(len(starts))
    end = np.minimum(begin + size, first[1:][text])
    use = (end - begin == size) | ((lengths[text] < size) & (begin == first[:-1][text]))
    hashes = RunHasher(byte_hasher(data).runs(starts, ends)).runs(begin[use], end[use])
    text = text[use]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])][: len(text)])
    return text[fresh], hashes[fresh], np.diff(np.r_[fresh, len(text)])


def prob_min_hash(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """For each text and register, the shingle whose arrival came first; 0 for a text without shingles."""
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, drawn = np.zeros(len(text)), 0
    while len(text):
        draws = max(1, min(_DRAWS // len(text), 4 * registers))
        numbers = mix(hashes[:, None] + np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * _STEP)
        waits = -np.log(((numbers >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / counts[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        register = ((mix(numbers) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        place = (text[:, None] * registers + register).ravel()
        np.minimum.at(earliest, place, times.ravel())
        first = np.flatnonzero(times.ravel() == earliest[place])
        winner[place[first]] = hashes[first // draws]
        time, drawn = times[:, -1], drawn + draws
        alive = time < earliest.reshape(texts, registers).max(1)[text]
        text, hashes, counts, time = text[alive], hashes[alive], counts[alive], time[alive]
    return winner.reshape(texts, registers)


def band_hashes(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The bucket of each text in each band."""
    signature = prob_min_hash(text, hashes, counts, texts, BANDS * BAND_ROWS)
    band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, (texts, 1))
    for row in range(BAND_ROWS):
        band = mix(band + signature[:, row::BAND_ROWS])
    return band.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in text_chunks(batch.column("text")):
            size = len(offsets) - 1
            text, hashes, counts = shingles(data, offsets)
            band = band_hashes(text, hashes, counts, size)
            lists = pa.ListArray.from_arrays(np.arange(0, size * BANDS + 1, BANDS, dtype=np.int32), pa.array(band.ravel()))
            filled = pa.array(np.bincount(text, minlength=size) > 0)
            kept = batch.slice(at, size)
            yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("key_1"), kept.column("key_2"), lists], ["doc_id", "key_1", "key_2", "bands"]).filter(filled)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact similarity of two texts, given as distinct sorted shingle hashes and their counts."""
    both = np.union1d(a[0], b[0])
    x, y = np.zeros(len(both)), np.zeros(len(both))
    x[np.searchsorted(both, a[0])], y[np.searchsorted(both, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio)
    x, y, ratio = x[order], y[order], ratio[order]
    after = np.searchsorted(ratio, ratio, "right")
    more_x, less_y = x.sum() - np.r_[0, np.cumsum(x)][after], np.r_[0, np.cumsum(y)][after]
    shared = (x > 0) & (y > 0)
    return float((1 / (more_x[shared] / x[shared] + less_y[shared] / y[shared])).sum())


def _similar(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
            out = []
            for _, data, offsets in text_chunks(texts):
                text, hashes, counts = shingles(data, offsets)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                out += [(hashes[i:j], counts[i:j]) for i, j in zip(cuts, cuts[1:])]
            return out

        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                pairs = zip(read(batch.column("text_a")), read(batch.column("text_b")))
                passed = pa.array([probability_jaccard(*pair) >= threshold for pair in pairs], pa.bool_())
                yield batch.select(["a", "b"]).filter(passed)

    return compare


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(SKETCH_BITS, dtype=np.uint64) * _STEP
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            for row, data, offsets in text_chunks(batch.column("text")):
                size = len(offsets) - 1
                counted = shingles(data, offsets)
                bands = pa.array([x.tobytes() for x in band_hashes(*counted, size)], pa.binary())
                winners = prob_min_hash(*counted, size, SKETCH_BITS)
                bits = np.packbits((mix(winners + places) & np.uint64(1)).astype(bool), axis=1)
                sketch = pa.array([x.tobytes() for x in bits], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, size), bands, sketch], ["id", "bands", "sketch"])


def _close(similarity: float, closest: bool):
    """Pairs of a stray and a member of other components whose sketches are close; with ``closest`` one for each two components.

    Two texts that share several buckets are a pair in the first of them only.
    """
    differ = (1 - similarity) / 2
    most = SKETCH_BITS * differ + SKETCH_MARGIN * (SKETCH_BITS * differ * (1 - differ)) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        lead, component, stray = (table.column(name).to_numpy() for name in ("lead", "component", "stray"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(lead), -1)
        x, y = np.flatnonzero(stray), np.flatnonzero(~stray)
        bits = np.zeros((len(x), len(y)), np.uint16)
        for left, right in zip(sketch[x].T, sketch[y].T):
            bits += np.bitwise_count(left[:, None] ^ right)
        i, j = np.nonzero((bits <= most) & (component[x][:, None] != component[y]))
        buckets = np.frombuffer(b"".join(table.column("bands").to_pylist()), np.int64).reshape(len(lead), -1)
        shared = (buckets[x[i]] == buckets[y[j]]).argmax(1)
        here = buckets[x[i], shared] == table.column("band")[0].as_py()
        i, j = i[here], j[here]
        bits, x, y = bits[i, j], x[i], y[j]
        if closest:
            low, high = np.minimum(component[x], component[y]), np.maximum(component[x], component[y])
            order = np.lexsort((bits, high, low))
            low, high = low[order], high[order]
            fresh = order[np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])][: len(order)]]
            x, y = x[fresh], y[fresh]
        return pa.table({"x": np.minimum(lead[x], lead[y]), "y": np.maximum(lead[x], lead[y])})

    return compare


def _smallest_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of one task."""
    links = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    nodes, ends = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    lowest = np.arange(len(nodes))
    while (lowest[a] != lowest[b]).any():
        low = np.minimum(lowest[a], lowest[b])
        for end in (a, b):
            np.minimum.at(lowest, lowest[end], low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[lowest])], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each node is connected to: node, component.

    ``links`` has columns a and b.  Every round hangs all larger neighbours of a node, then
    the node itself, below the smallest of them, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain.  At most TASK_LINKS links are
    solved in one task instead, as the rounds' shuffles would take far longer than
    the work.  Nodes without links are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct().checkpoint()
    if edges.count() <= TASK_LINKS:
        return edges.coalesce(1).mapInArrow(_smallest_connected, "node long, component long")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy(F.col("node").alias("of")).agg(F.min("up").alias("low")).select("of", F.least("of", "low").alias("low"))
        hung = both.where("up > node").join(least, F.col("node") == F.col("of")).select(F.col("up").alias("node"), F.col("low").alias("up")).distinct()
        lowest = hung.groupBy(F.col("node").alias("of")).agg(F.min("up").alias("low"))
        pairs = hung.join(lowest, F.col("node") == F.col("of"))
        edges = (
            pairs.select(F.col("up").alias("node"), F.col("low").alias("up"))
            .unionByName(pairs.select("node", F.col("low").alias("up")))
            .where("node != up")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("node").agg(F.min("up").alias("component"))
        state = now


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Assign every document to its group: doc_id and class_id, the smallest doc_id of the group.

    ``docs`` needs doc_id and text; other columns are ignored.  A document without a copy
    is a group of its own, and so is one without words.  Rows that agree in doc_id
    count as one document.  A row without doc_id has no class_id.
    """
    shared_dir(docs.sparkSession)  # checkpoints need it
    texts = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key_1"), F.xxhash64(F.lit(1), "text").alias("key_2")
    )
    distinct = (
        texts.mapInArrow(_bands, "doc_id long, key_1 long, key_2 long, bands array<long>")
        .groupBy("key_1", "key_2")
        .agg(F.min("doc_id").alias("lead"), F.first("bands").alias("bands"))
        .select("key_1", "key_2", "lead", "bands")
    )
    bucket = Window.partitionBy("band")
    members = (
        distinct.select("lead", F.explode("bands").alias("band")).withColumn("members", F.count("*").over(bucket)).where("members > 1").checkpoint()
    )
    centrality = members.groupBy(F.col("lead").alias("of")).agg(F.sum("members").alias("met"))
    ranked = (
        members.join(centrality, F.col("lead") == F.col("of"))
        .withColumn("centre", F.max(F.struct("met", (-F.col("lead")).alias("id"))).over(bucket))
        .select("band", "lead", (-F.col("centre.id")).alias("centre"))
        .checkpoint()
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar enough."""
        wanted = pairs.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        first, second = (texts.select(F.col("doc_id").alias(f"id_{k}"), F.col("text").alias(f"text_{k}")) for k in "ab")
        with_texts = wanted.join(first, F.col("a") == F.col("id_a")).join(second, F.col("b") == F.col("id_b")).select("a", "b", "text_a", "text_b")
        return with_texts.mapInArrow(_similar(similarity), "a long, b long").checkpoint()

    links = linked(ranked.select(F.col("lead").alias("x"), F.col("centre").alias("y")))
    groups = connected_components(links).checkpoint()
    sketches = compared = None
    # Components with many links between them need only one: first the closest pair of each two, then all pairs still apart.
    for closest in (True, False):
        placed = ranked.join(groups, F.col("lead") == F.col("node"), "left").select("band", "lead", "centre", F.coalesce("component", "lead").alias("component"))
        parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"), F.max(F.col("lead") == F.col("centre")).alias("central"))
        cuts = (
            parts.groupBy(F.col("band").alias("of"))
            .agg(
                F.max(F.when(F.col("central"), F.col("component"))).alias("main"),
                F.ceil(F.sum("size") / PIECE).alias("pieces"),
                F.ceil(F.sum(F.when(~F.col("central"), F.col("size"))) / PIECE).alias("stray_pieces"),
            )
            .where("stray_pieces > 0")
        )
        apart = placed.join(cuts, F.col("band") == F.col("of")).drop("of", "centre")
        if sketches is None:
            apart = apart.checkpoint()
            crowded = apart.select(F.col("lead").alias("of")).distinct()
            sketches = texts.join(crowded, F.col("doc_id") == F.col("of"), "left_semi").select("doc_id", "text").mapInArrow(_sketches, "id long, bands binary, sketch binary").checkpoint()
        as_member = "transform(sequence(0, stray_pieces - 1), k -> struct(k as row, pmod(xxhash64(lead), pieces) as column, false as stray))"
        as_stray = "transform(sequence(0, pieces - 1), k -> struct(pmod(xxhash64(lead), stray_pieces) as row, k as column, true as stray))"
        close = (
            apart.withColumn("at", F.explode(F.expr(f"concat({as_member}, filter({as_stray}, k -> component != main))")))
            .join(sketches, F.col("lead") == F.col("id"))
            .select("band", "at.*", "lead", "component", "bands", "sketch")
            .groupBy("band", "row", "column")
            .applyInArrow(_close(similarity, closest), "x long, y long")
            .distinct()
        )
        if compared is not None:
            close = close.join(compared, ["x", "y"], "left_anti")
        compared = close.checkpoint()
        if compared.isEmpty():
            break
        # Earlier links count by the components they made.
        groups = connected_components(linked(compared).unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))).checkpoint()
    classes = distinct.join(groups, F.col("lead") == F.col("node"), "left").select("key_1", "key_2", F.coalesce("component", "lead").alias("class_id"))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("of_1"), F.xxhash64(F.lit(1), "text").alias("of_2"))
        .join(classes, (F.col("of_1") == F.col("key_1")) & (F.col("of_2") == F.col("key_2")), "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those that are near duplicates of a document with a smaller id."""
    copies = near_duplicates(docs, similarity).where("class_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    return rows.join(copies, F.col("row_id") == F.col("copy_id"), "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
