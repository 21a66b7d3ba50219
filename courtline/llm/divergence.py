"""How far the sources of a language differ in their use of terms, with an exact price for every pair.

Each language keeps the terms of enough documents and deals them into blocks.  A task gets
one block with the counts of all sources and builds a segment tree over the block's term
ids for each source, all trees at once: equal counts share a leaf, and nodes with equal
children are one node (hash consing), across all sources.  To price two sources, both trees
are walked from their roots at the same time; a pair of nodes that comes up again is
priced once.  Prices of all blocks add up to the whole.

Counts are exact, prices are whole numbers, and no task needs all terms of a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.textscan import byte_hasher, text_chunks, word_bytes, words
from courtline.plans.storage import shared_dir

#: Terms need this many documents of their language; each count is raised by SMOOTHING; shares are in parts of SCALE.
LEAST_DOCS, SMOOTHING, SCALE = 30, 5, 10**9
TOP_TERMS = 50
#: Counts (terms times sources) that one block holds on average.
BLOCK_COUNTS = 1 << 18

#: Terms are runs of ASCII letters and everything beyond ASCII.
_LETTERS = word_bytes({*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct term of each group in a chunk: how often it occurs, and in how many documents."""
    for batch in batches:
        langs, sources = (np.unique(batch.column(k).to_numpy(zero_copy_only=False), return_inverse=True) for k in (0, 1))
        group_of = langs[1] * len(sources[0]) + sources[1]
        for row, data, offsets in text_chunks(batch.column(2), 4 << 20):
            data = _LOWER[data]
            starts, ends, first = words(data, offsets, _LETTERS)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            group, hashes = group_of[row + text], byte_hasher(data).runs(starts, ends)
            order = np.lexsort((text, hashes, group))
            group, hashes, text = group[order], hashes[order], text[order]
            fresh = np.r_[True, (group[1:] != group[:-1]) | (hashes[1:] != hashes[:-1])][: len(order)]
            begin = np.flatnonzero(fresh)
            new_doc = fresh | np.r_[True, text[1:] != text[:-1]][: len(order)]
            n_docs = np.diff(np.r_[0, np.cumsum(new_doc)][np.r_[begin, len(order)]])
            plain, one = data.tobytes(), order[begin]
            terms = pa.array([plain[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())], pa.binary()).cast(pa.string())
            names = [pa.array(names[number], pa.string()) for names, number in zip((langs[0], sources[0]), np.divmod(group[begin], len(sources[0])))]
            yield pa.RecordBatch.from_arrays([*names, terms, pa.array(np.diff(np.r_[begin, len(order)])), pa.array(n_docs)], ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """lang, term and counts (an array of source and n) of every term in at least ``least_docs`` documents of its language."""
    named = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (
        named.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term", "counts")
    )


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long division, so that nothing overflows."""
    below = totals + SMOOTHING * terms
    whole, rest = np.zeros(len(counts), np.int64), counts + SMOOTHING
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + more
    return whole + 1


class SharedTrees:
    """Segment trees over the same ids, one for each row of counts; equal subtrees are one node.

    ``levels`` hold the children of all nodes, from the leaves up; leaves hold their count.
    """

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, self.levels = nodes.reshape(counts.shape), []
        while nodes.shape[1] > 1:
            if nodes.shape[1] % 2:
                nodes = np.pad(nodes, ((0, 0), (0, 1)), constant_values=-1)
            pairs, found = np.unique((nodes[:, ::2] << 32) | (nodes[:, 1::2] & 0xFFFFFFFF), return_inverse=True)
            self.levels.append((pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.uint32).view(np.int32).astype(np.int64)))
            nodes = found.reshape(nodes.shape[0], -1)
        self.roots = nodes[:, 0]

    def differences(self, tree: int, others: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """Over all ids, the sum of differences between the shares of one tree and of each of the others."""
        owner, mine, theirs = np.arange(len(others)), np.full(len(others), self.roots[tree]), self.roots[others]
        steps = []
        for left, right in reversed(self.levels):
            sides = [np.stack([owner, side[mine], side[theirs]]) for side in (left, right)]
            both = np.concatenate(sides, axis=1)
            present = np.flatnonzero(both[1] >= 0)
            # Node pairs that come up more than once are followed once.
            width = int(both[1:].max(initial=0)) + 1
            key, place = np.unique((both[0, present] * width + both[1, present]) * width + both[2, present], return_inverse=True)
            steps.append((present, place, len(mine)))
            owner, mine, theirs = key // width // width, key // width % width, key % width
        price = np.abs(
            shares(self.leaves[mine], np.full(len(mine), totals[tree]), terms) - shares(self.leaves[theirs], totals[others][owner], terms)
        )
        for present, place, size in reversed(steps):
            sides = np.zeros(2 * size, np.int64)
            sides[present] = price[place]
            price = sides[:size] + sides[size:]
        return price


_PRICES = "lang string, source string, part string, item string, value long"


def _price_block(top: int):
    def price(table: pa.Table) -> pa.Table:
        """Prices of one block: rows without a term name the sources and their totals, the others hold counts."""
        lang, kept = table.column("lang")[0].as_py(), table.column("kept")[0].as_py()
        term, source = (table.column(name).to_numpy(zero_copy_only=False) for name in ("term", "source"))
        n, total = table.column("n").to_numpy(), table.column("total").to_numpy()
        header = np.array([x is None for x in term], bool)
        names, order = np.unique(source[header], return_index=True)
        totals = total[header][order]
        terms, column = np.unique(term[~header], return_inverse=True)
        counts = np.zeros((len(names), len(terms)), np.int64)
        counts[np.searchsorted(names, source[~header]), column] = n[~header]
        together = counts.sum(0)
        order = np.argsort(-together, kind="stable")  # rare terms side by side: there most counts agree
        trees = SharedTrees(counts[:, order]) if len(terms) else None
        out = []
        for one in range(len(names)):
            others = np.arange(one + 1, len(names))
            value = trees.differences(one, others, totals, kept) if trees else np.zeros(len(others), np.int64)
            for a, b in ((np.full(len(others), one), others), (others, np.full(len(others), one))):
                out.append((names[a], np.full(len(a), "pair"), names[b], value))
            used = np.flatnonzero(counts[one])
            gain = shares(counts[one, used], np.full(len(used), totals[one]), kept) - shares(together[used], np.full(len(used), totals.sum()), kept)
            best = np.lexsort((used, -gain))[:top]  # terms are in order already
            best = best[gain[best] > 0]
            out.append((np.full(len(best), names[one]), np.full(len(best), "term"), terms[used[best]], gain[best]))
        columns = [np.concatenate(x) for x in zip(*out)]
        return pa.table([pa.array([lang] * len(columns[0]), pa.string()), *(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])

    return price


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """Price every two sources of a language, and the terms that set a source apart: lang, source, part, item, value, rank.

    ``docs`` needs text, lang and source; null counts as ''; other columns are ignored.  Part
    ``pair`` has a row for each other source; part ``term`` the ``top`` terms that a source
    uses more than its language does.  Ranks start at 1, highest value first, then by item.
    Repeated rows count as often as they occur.  Sources without terms are priced, too.
    """
    spark = docs.sparkSession
    shared_dir(spark)  # the checkpoints need it
    terms = kept_terms(docs, least_docs).checkpoint()
    counts = terms.select("lang", "term", F.explode("counts").alias("count")).select("lang", "term", "count.*")
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    totals = groups.join(used, ["lang", "source"], "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"))
    size = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    of_lang = (
        totals.groupBy("lang")
        .agg(F.count("*").alias("sources"))
        .join(size, "lang", "left")
        .select("lang", F.coalesce("kept", F.lit(0)).alias("kept"), F.ceil((F.coalesce("kept", F.lit(0)) * F.col("sources") + 1) / block_counts).alias("blocks"))
    )
    header = (
        totals.join(of_lang, "lang")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lang", "block", "kept", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "total")
    )
    entries = counts.join(of_lang, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "kept", "source", "term", "n", F.lit(0).cast("long").alias("total")
    )
    prices = header.unionByName(entries).groupBy("lang", "block").applyInArrow(_price_block(top), _PRICES)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (
        prices.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of the documents table, language by language."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
