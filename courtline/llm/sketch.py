"""Count-min sketches that tell which keys of a corpus may occur more than once.

Every Arrow batch contributes a sparse partial sketch, the partial sketches are
summed block by block on the executors, and only one bit a cell ("two or more")
returns to the driver for broadcast.  A cell counts every key that falls into
it, so counts are never too low: a key that occurs twice is always reported,
a unique key rarely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.textscan import mix

DEPTH = 4
BLOCK = 1 << 16
#: A row of the sketch has 2**28 cells at most: 128 MB of bits in all.  Beyond
#: that more unique keys are reported as repeated, which costs time only.
MAX_WIDTH_LOG2 = 28


def _cells(keys: np.ndarray, width_log2: int) -> Iterator[np.ndarray]:
    """The cell of every key in each row of the sketch, rows numbered one after another."""
    for row in range(DEPTH):
        yield (mix(keys + np.uint64(row + 1)) >> np.uint64(64 - width_log2)) + np.uint64(row << width_log2)


class RepeatedKeys:
    """The merged sketch, one bit a cell."""

    def __init__(self, bits: np.ndarray, width_log2: int):
        self.bits, self.width_log2 = bits, width_log2

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may occur twice or more; never False for a key that does."""
        out = np.ones(len(keys), bool)
        for cells in _cells(keys, self.width_log2):
            out &= (self.bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def repeated_keys(docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], bytes_per_cell: int = 64) -> Broadcast:
    """Sketch the keys that ``keys_of`` finds in the column ``text`` of all rows, and broadcast the result.

    The width follows the corpus: a cell for every ``bytes_per_cell`` bytes of text.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width_log2 = min(MAX_WIDTH_LOG2, max(16, (size // bytes_per_cell).bit_length()))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = keys_of(batch.column(0))
            cells, counts = np.unique(np.concatenate([*_cells(keys, width_log2)]), return_counts=True)
            blocks, begin = np.unique(cells // BLOCK, return_index=True)
            end = np.r_[begin[1:], len(cells)]
            low, many = (cells % BLOCK).astype(np.uint16), np.minimum(counts, 2).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks.astype(np.int64)),
                "cells": pa.array([low[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                "counts": pa.array([many[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
            })

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = np.frombuffer(cells, np.uint16)
                total[at] = np.minimum(2, total[at] + np.frombuffer(counts, np.uint8))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([*sums], pa.int64()),
            "bits": pa.array([np.packbits(x >= 2, bitorder="little").tobytes() for x in sums.values()], pa.binary()),
        })

    blocks = (
        docs.select("text")
        .mapInArrow(partial, "block long, cells binary, counts binary")
        .repartition("block")
        .mapInArrow(merged, "block long, bits binary")
    )
    bits = np.zeros((DEPTH << width_log2) // 8, np.uint8)
    for block, part in blocks.toLocalIterator():
        bits[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return spark.sparkContext.broadcast(RepeatedKeys(bits, width_log2))
