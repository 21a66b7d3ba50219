"""Vectorised scanning of text columns inside Spark tasks.

Arrow hands a task its texts as one UTF-8 buffer plus offsets.  The functions
here find and hash words over that buffer with numpy, without a Python object
per word.  Work goes chunk by chunk, so memory follows the chunk size (or the
longest single text), never the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_bytes(separators: set[int]) -> np.ndarray:
    """Lookup table: True for every byte that belongs to a word."""
    return np.array([b not in separators for b in range(256)])


#: Words are runs of anything but the space and the control characters tab to carriage return.
SPACED = word_bytes({0x20, *range(0x09, 0x0E)})


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, one row at least.

    A null text counts as an empty one.
    """
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * _MIX_1
    x ^= x >> np.uint64(27)
    x *= _MIX_2
    x ^= x >> np.uint64(31)
    return x


#: The longest run of powers computed so far for each base; shorter ones are its beginning.
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64."""
    if len(_POWERS.get(base, ())) < size:
        out = np.full(1 << max(10, (size - 1).bit_length()), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:size]


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class RunHasher:
    """Hashes of runs of a sequence, each from two prefix sums of a polynomial modulo 2**64."""

    def __init__(self, codes: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self.inverse = pow(base, -1, 1 << 64)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(base, max(1, len(codes)))[: len(codes)], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = powers(self.inverse, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * scale[starts] + (ends - starts).astype(np.uint64))


def byte_hasher(data: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> RunHasher:
    return RunHasher(_BYTE_CODES[data], base)


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words, and the number of the first word of each text.

    ``first`` has one entry more than there are texts.
    """
    inside = is_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding(values: np.ndarray, width: int, combine=np.minimum) -> np.ndarray:
    """combine() over every window of ``width`` neighbours; one result for each window start."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while size * 2 <= width:
        out, size = combine(out[:-size], out[size:]), size * 2
    return out if size == width else combine(out[: len(values) - width + 1], out[width - size :])


def fits(first: np.ndarray, width: int, size: int) -> np.ndarray:
    """For each of ``size`` positions, whether a window of ``width`` that starts there stays in its text."""
    left = np.repeat(first[1:], np.diff(first))
    return left - np.arange(size) >= width


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags of the positions that lie in any of the spans."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0
