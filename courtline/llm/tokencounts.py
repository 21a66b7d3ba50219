"""Token counts of every prefix of a text, so that cuts and budgets need no second encoding.

A byte-level BPE encodes a prefix of a piece as a shorter prefix and one token more.  A
token may follow another if merging the bytes of both, side by side, never joins them;
and a run of tokens is what the tokenizer gives if this holds for all neighbours.  So,
going through a piece from left to right, the last token of each prefix is the one that
ends there and may follow the last token of the prefix before it: counts grow from those
of shorter prefixes.  Distinct pieces are solved once, in alphabetical order, so that
what two neighbours begin with is solved once, too.  A text's counts are those of its
pieces, shifted by the tokens before them.

The count after n characters is what the tokenizer gives for these n characters alone.
It may fall as n grows, since a longer piece may be a single token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.pieces import PieceTable, Splitter, code_points, load_tokenizer, special_strings, spread, text_runs

#: Documents with more tokens are marked in the report.
TOKEN_LIMIT = 512
#: Pairs of tokens of which a worker remembers whether one may follow the other.
MAX_PAIRS = 1_000_000


def letter_bytes() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others are numbered from 256 on.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PrefixCounter:
    """Counts the tokens of all prefixes of pieces by dynamic programming over the merges."""

    def __init__(self, definition: str):
        model, letters = json.loads(definition)["model"], letter_bytes()
        vocabulary = model["vocab"]
        self.tokens = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if all(c in letters for c in token)}
        self.longest = max(map(len, self.tokens))
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.merges[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.follows: dict[tuple[int | None, int], bool] = {}
        self.whole: dict[int, bool] = {}

    def _apart(self, left: int, right: int, until: float = inf) -> bool:
        """Whether no merge joins two tokens that stand side by side.

        Their merges are undone from the latest on.  Each step shows two neighbours at the
        border and until when they stood there; a merge of them with an earlier turn would
        have come first.  Of equal merges the left one comes first.
        """
        while True:
            if 2 * self.merges.get((left, right), inf) < until:
                return False
            of_left, of_right = self.parts.get(left), self.parts.get(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or (of_left is not None and of_left[2] > of_right[2]):
                left, until = of_left[1], 2 * of_left[2]
            else:
                right, until = of_right[0], 2 * of_right[2] + 1

    def _stands_alone(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        if token not in self.whole:
            left, right, rank = self.parts.get(token, (None, None, 0))
            self.whole[token] = left is None or (self._stands_alone(left) and self._stands_alone(right) and self._apart(left, right, 2 * rank))
        return self.whole[token]

    def _may_follow(self, before: int | None, token: int) -> bool:
        return self._stands_alone(token) and (before is None or self._apart(before, token))

    def count(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, the tokens of its first character, of its first two, and so on; and how many characters it has."""
        if len(self.follows) > MAX_PAIRS:
            self.follows.clear()
        encoded = [piece.encode() for piece in pieces]
        counted: list[list[int]] = [[]] * len(pieces)
        known, follows = self.tokens.get, self.follows
        #: For each prefix of the current piece: its last token, where that begins, and how many there are.
        last, starts, counts, before = [None], [0], [0], b""
        for number in sorted(range(len(pieces)), key=encoded.__getitem__):
            data = encoded[number]
            same = next((k for k, (a, b) in enumerate(zip(before, data)) if a != b), min(len(before), len(data)))
            del last[same + 1 :], starts[same + 1 :], counts[same + 1 :]
            for end in range(same + 1, len(data) + 1):
                # Only one token fits; mostly the last one grows, or a later start takes over.
                likely = starts[end - 1]
                for begin in chain(range(likely, end), range(likely - 1, max(0, end - self.longest) - 1, -1)):
                    token = known(data[begin:end])
                    if token is not None:
                        pair = last[begin], token
                        if pair not in follows:
                            follows[pair] = self._may_follow(*pair)
                        if follows[pair]:
                            break
                last.append(token)
                starts.append(begin)
                counts.append(counts[begin] + 1)
            before = data
            if len(data) == len(pieces[number]):
                counted[number] = counts[1:]
            else:  # a character ends before a byte that doesn't continue it
                counted[number] = [n for n, following in zip(counts[1:], [*data[1:], 0]) if following & 0xC0 != 0x80]
            if len(data) == 3 and data[:1] == b"'" and data[1:].isalpha():  # 're alone is one piece, 'r is two
                counted[number] = [counts[1], 2, counts[3]]
        return np.fromiter(chain.from_iterable(counted), np.int32), np.fromiter(map(len, counted), np.int64)


class TextCounter:
    """Prefix counts of whole texts."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self.splitter, (self.special, _) = Splitter(tokenizer), special_strings(tokenizer)
        self.table = PieceTable(PrefixCounter(definition).count)

    def _plain(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """(counts, offsets): the counts of all prefixes of texts, special strings read as ordinary text."""
        text, chars, offsets = code_points(texts)
        starts, ends, (gap_starts, gap_ends) = self.splitter.split(chars, offsets)
        pieces = len(starts)
        # A gap that text follows is cut in two, but a prefix that ends with it has it in one piece.
        begins, sizes = self.table.find(text, chars, np.r_[starts, gap_starts], np.r_[ends, gap_ends])
        totals = self.table.values[begins + sizes - 1].astype(np.int64)
        before = np.r_[0, np.cumsum(totals[:pieces])]
        before = before[:-1] - np.repeat(before[np.searchsorted(starts, offsets[:-1])], np.diff(np.searchsorted(starts, offsets)))
        counts = self.table.values[spread(begins[:pieces], sizes[:pieces])] + np.repeat(before, sizes[:pieces])
        counts[gap_ends - 1] = before[np.searchsorted(starts, gap_starts)] + totals[pieces:]
        return counts, offsets

    def count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """(counts, offsets): the token counts of all prefixes of all texts, and where each text's begin."""
        if self.special is None or not any(map(self.special.search, texts)):
            return self._plain(texts)
        # Each part ends with a special string, which is one token once it is complete.
        parts, special, parts_of = [], [], []
        for text in texts:
            at = 0
            for found in self.special.finditer(text):
                parts.append(text[at : found.end()])
                special.append(len(found[0]))
                at = found.end()
            parts.append(text[at:])
            special.append(0)
            parts_of.append(len(parts))
        counts, offsets = self._plain(parts)
        total = 0
        for part, (length, begin, end) in enumerate(zip(special, offsets.tolist(), offsets[1:].tolist())):
            if length:
                counts[end - 1] = 1 + (counts[end - length - 1] if end - length > begin else 0)
            counts[begin:end] += total
            total = 0 if not length else int(counts[end - 1])
        return counts, offsets[np.r_[0, parts_of]]


@lru_cache(maxsize=1)
def _counter(definition: str) -> TextCounter:
    return TextCounter(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def prefix_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """For each row: doc_id, n_bytes, n_tokens and prefix_tokens, the token count after each character.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is empty: no
    tokens and no prefixes.  Strings of added tokens count as the one token they are.
    Repeated rows stay.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for run in text_runs(texts):
                counts, offsets = counter.count(texts[run])
                totals = np.where(np.diff(offsets) > 0, np.r_[0, counts][offsets[1:]], 0)
                columns = [
                    batch.column(0)[run.start : run.stop],
                    pa.array([len(text.encode()) for text in texts[run]], pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(counts.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


def fitting_characters(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """How many characters a text may keep to have at most ``budget`` tokens: the longest such prefix."""
    fits = F.transform(prefix_tokens, lambda tokens, at: F.when(tokens <= budget, at + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the limit."""
    counted = prefix_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
