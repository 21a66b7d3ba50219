"""The pieces that a byte-level BPE tokenizer encodes one by one, and what is known of each.

Such a tokenizer first cuts a text into words, numbers, signs and gaps, and merges bytes
within these pieces only.  Here whole chunks of texts are cut at once with numpy, and a
table holds numbers for each distinct piece (its ids, its counts), so that the costly
work is done once for each distinct piece, not for each of its places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from courtline.llm.textscan import RunHasher, mix

#: Characters of a chunk of texts (one text at least), and pieces that a table remembers.
CHUNK_CHARS, MAX_PIECES = 1 << 20, 2_000_000

_LETTER, _NUMBER, _SIGN, _GAP = 1, 2, 3, 4
_SPACE, _QUOTE = ord(" "), ord("'")
#: Endings that form a piece of their own after a quote: 's, 't, 'm, 'd and 're, 've, 'll.
_SHORT_ENDINGS, _LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def load_tokenizer(definition: str):
    """The tokenizer of a definition in JSON; it must be a byte-level BPE without a normalizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer or tokenizer.pre_tokenizer.add_prefix_space:
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    return tokenizer


def special_strings(tokenizer) -> tuple[re.Pattern | None, dict[str, int]]:
    """A pattern for the strings that the tokenizer reads as one id wherever they stand, and these ids."""
    added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    return (re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None), added


def text_runs(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of texts of at most ``limit`` characters, one text at least."""
    begin, size = 0, 0
    for at, text in enumerate(texts):
        if at > begin and size + len(text) > limit:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


class Splitter:
    """Cuts texts as the tokenizer does; it is asked for the kind of each new character."""

    def __init__(self, tokenizer):
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.zeros(0x110000, np.uint8)

    def _kind(self, char: str) -> int:
        """What the character continues: a word, a number, signs, or none of them."""
        return next((kind for kind, before in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")) if len(self.cut(before + char)) == 1), _GAP)

    def split(self, chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """(starts, ends) of all pieces, and of all gaps that are cut because text follows them.

        ``chars`` are the code points of texts that begin at ``offsets``.
        """
        size = len(chars)
        kind = self.kinds[chars]
        if not kind.all():
            for code in np.unique(chars[kind == 0]).tolist():
                self.kinds[code] = self._kind(chr(code))
            kind = self.kinds[chars]
        first = np.zeros(size + 3, bool)
        first[offsets] = first[size:] = True
        starts = first.copy()
        starts[1:size] |= kind[1:] != kind[:-1]
        gap = kind == _GAP
        run = np.flatnonzero(starts[:size] & gap)
        # The last character of a gap before text stands alone; a space joins that text.
        last = np.flatnonzero(gap & ~np.r_[gap[1:], True] & ~first[1 : size + 1])
        begin = run[np.searchsorted(run, last, "right") - 1]
        starts[last] = True
        starts[last[chars[last] == _SPACE] + 1] = False
        quotes = np.flatnonzero((chars == _QUOTE) & starts[:size] & ~first[1 : size + 1])
        after = np.r_[chars, 0, 0]
        for ending in (*_SHORT_ENDINGS, *_LONG_ENDINGS):
            found = quotes[after[quotes + 1] == ord(ending[0])]
            if len(ending) == 2:
                found = found[(after[found + 2] == ord(ending[1])) & ~first[found + 2]]
            starts[found + 1] = first[found + 1]
            starts[found + 1 + len(ending)] = True
        begins = np.flatnonzero(starts[:size])
        cut = last > begin
        return begins, np.r_[begins[1:], size][: len(begins)], (begin[cut], last[cut] + 1)


class PieceTable:
    """Numbers known of each distinct piece, in one flat array.

    ``learn`` gets new pieces and returns the numbers of all, one piece after another, and
    how many each has.  Pieces are told apart by 64-bit hashes.  A full table keeps the half
    that was used most.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = MAX_PIECES):
        self.learn, self.limit = learn, limit
        self.hashes, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))

    def _trim(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.limit // 2])
        self.values = self.values[spread(self.begins[kept], self.sizes[kept])]
        self.hashes, self.sizes, self.uses = self.hashes[kept], self.sizes[kept], self.uses[kept] // 2
        self.begins = np.cumsum(self.sizes) - self.sizes

    def find(self, text: str, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begins, sizes) in ``values`` of the numbers of each piece of ``text``; good until the next call."""
        if len(self.hashes) > self.limit:
            self._trim()
        codes = mix((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        distinct, example, place, times = np.unique(RunHasher(codes).runs(starts, ends), return_index=True, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.r_[self.hashes, np.uint64(0)][at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        new = np.union1d(new, np.flatnonzero(at == len(self.hashes)))
        if len(new):
            flat, sizes = self.learn([text[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            self.begins = np.insert(self.begins, at[new], len(self.values) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.uses = np.insert(self.uses, at[new], 0)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.values = np.r_[self.values, flat.astype(np.int32)]
            at = np.searchsorted(self.hashes, distinct)
        self.uses[at] += times
        return self.begins[at][place], self.sizes[at][place]


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``begins``, one run after another."""
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def code_points(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts as one, its code points, and where each text begins; one more offset for the end."""
    text = "".join(texts)
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))]
