"""Toxicity scores that see through disguised spelling.

A disguised word is read as the output of a noisy channel: digits and signs stand for
letters (l0ser), letters repeat (stuuupid) or stand apart (i d i o t).  All readings of a
word form a lattice of characters, and Viterbi decoding picks the one that is likeliest under
a model of character 4-grams, counted over the whole corpus.  Words with one reading
only need no decoding: those without signs, unlikely doubled letters and letters that stand apart.

The restored texts are scored by a lexicon learned from labelled rows: words and word
beginnings that mark toxic texts, each with its precision.  They are chosen one by one,
the one that explains most toxic texts not yet explained first; words that only happen
to stand near them are never needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.textscan import SPACED, byte_hasher, runs_of, text_chunks, word_bytes, words

#: Labelled rows that the lexicon is learned from, at most; chosen by a hash of their id.
TRAINING_ROWS = 12_000
THRESHOLD = 0.7
#: A word or beginning enters the lexicon with this share of toxic texts, and if it explains so many more.
MIN_PRECISION, MIN_TEXTS = 0.85, 4
BEGINNINGS = (4, 5, 6)

#: Letters that a sign may stand for; a space if it may as well end a word.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "il ", "|": "il ", "+": "t "}
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LETTER = word_bytes({*range(0x61), *range(0x7B, 0x80)})
_SIGN = np.isin(np.arange(256), [ord(c) for c in SIGNS])
_GAP = np.isin(np.arange(256), [ord(c) for c in " .-_*\n\t"])

#: Character classes of the language model: 0 ends a word, 1 to 26 are letters, 27 is any other letter.
CLASSES = 28
_CLASS = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 0x80 else 0 for b in range(256)], np.int64)


def count_characters(docs: DataFrame) -> np.ndarray:
    """Counts of all character 4-grams in the texts of all rows, by class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(CLASSES**4, np.int64)
            for _, data, _ in text_chunks(batch.column(0)):
                kind = _CLASS[_LOWER[data[(data & 0xC0) != 0x80]]]
                if len(kind) > 3:
                    grams = ((kind[:-3] * CLASSES + kind[1:-2]) * CLASSES + kind[2:-1]) * CLASSES + kind[3:]
                    # Letters that stand apart would teach that words have one letter.
                    alone = (kind[:-3] == 0) & (kind[1:-2] > 0) & (kind[2:-1] == 0) & (kind[3:] > 0)
                    alone[:-2] &= alone[2:]
                    spelled = np.flatnonzero(alone[:-2])
                    use = np.ones(len(grams), bool)
                    for step in range(5):
                        use[np.minimum(spelled + step, len(use) - 1)] = False
                    total += np.bincount(grams[use], minlength=len(total))
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "times"])

    counts = np.zeros(CLASSES**4, np.int64)
    rows = docs.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    counts[rows["gram"].to_numpy()] = rows["times"].to_numpy()
    return counts


def language_model(counts: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """Log probability of each character after the three before it, smoothed by shorter contexts."""
    grams = counts.reshape((CLASSES,) * 4).astype(float)
    model = np.full(CLASSES, 1 / CLASSES)
    for order in range(4):
        seen = grams.sum(axis=tuple(range(3 - order)))
        model = (seen + weight * model) / (seen.sum(-1, keepdims=True) + weight)
    return np.log(model).astype(np.float32)


def _class_of(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27


class Restorer:
    """Viterbi decoding of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.restore = lru_cache(maxsize=100_000)(self._restore)

    @staticmethod
    def lattice(word: str) -> Iterator[list[str]]:
        """For each run of one character, what it may stand for: a letter, or that letter twice; for a gap, nothing or the end of a word."""
        for sign, run in groupby(word.lower(), lambda x: x if x in SIGNS or x.isalpha() else " "):
            if sign == " ":
                yield ["", " "]
                continue
            letters = SIGNS.get(sign, sign)
            times = (1, 2) if len(list(run)) > 1 else (1,)
            yield [x * n for x in letters for n in times]

    def _restore(self, word: str) -> str:
        paths = {(0, 0, 0): (0.0, None)}  # last three classes: log probability and the letters so far, as a linked list
        for choices in self.lattice(word):
            longer: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
            for state, (score, text) in paths.items():
                for choice in choices:
                    after, total = state, score
                    for letter in choice:
                        kind = _class_of(letter)
                        total += float(self.model[after][kind])
                        after = (after[1], after[2], kind)
                    if after not in longer or total > longer[after][0]:
                        longer[after] = (total, (text, choice))
            paths = longer
        _, text = max(((score + float(self.model[state][0]), text) for state, (score, text) in paths.items()), key=lambda x: x[0])
        letters = []
        while text:
            text, choice = text
            letters.append(choice)
        return "".join(reversed(letters))


def _needless(data: np.ndarray, places: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Whether the language model prefers one letter to the two equal ones at each of the places; True if more than these two matter."""
    kind = np.r_[0, 0, _CLASS[data], 0, 0, 0]
    early, before, letter, again, after, late = (kind[places + k] for k in range(6))
    early = np.where(before > 0, early, 0)
    twice = model[early, before, letter, again] + model[before, letter, again, after]
    once = model[early, before, letter, after]
    rest = np.where(after > 0, model[letter, again, after, late] - model[before, letter, after, late], 0)
    return (twice + rest < once) | (after == letter) | (letter == 27)


def disguised(data: np.ndarray, offsets: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the words that look disguised; letters that stand apart count as one word."""
    starts, ends, first = words(data, offsets, SPACED)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    padded = np.r_[np.uint8(0x20), data, np.uint8(0x20)]
    before, here, after = padded[:-2], padded[1:-1], padded[2:]
    letter = _LETTER[here]
    doubled = np.flatnonzero(letter & (here == after))
    doubled = doubled[_needless(data, doubled, model)]
    letters, signs = (np.r_[0, np.cumsum(x)] for x in (letter, _SIGN[here]))
    alone = (letter | _SIGN[here]) & _GAP[before] & _GAP[after]
    apart = np.zeros(len(data), bool)
    apart[:-4] = alone[:-4] & alone[2:-2] & alone[4:]
    odd = (letters[ends] > letters[starts]) & (signs[ends] > signs[starts])
    odd[np.searchsorted(starts, np.r_[doubled, np.flatnonzero(apart)], "right") - 1] = True
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Three or more words of one letter each, in one text, are one disguised word.
    single = ends - starts == 1
    joined = single[1:] & single[:-1] & (text[1:] == text[:-1])
    a, b = runs_of(joined)
    a, b = a[b - a >= 2], b[b - a >= 2]
    inside = np.zeros(len(starts) + 1, np.int64)
    np.add.at(inside, a, 1)
    np.add.at(inside, b + 1, -1)
    own = np.flatnonzero(odd & (np.cumsum(inside)[:-1] == 0))
    return np.r_[text[own], text[a]], np.r_[starts[own], starts[a]], np.r_[ends[own], ends[b]]


def _marks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row, feature) chunk by chunk: hashes of all words and of their beginnings."""
    for at, data, offsets in text_chunks(texts):
        data = _LOWER[data]
        starts, ends, first = words(data, offsets, _LETTER)
        hasher, row = byte_hasher(data), np.repeat(np.arange(len(first) - 1), np.diff(first))
        rows, found = [row], [hasher.runs(starts, ends)]
        for length in BEGINNINGS:
            long = ends - starts >= length
            rows.append(row[long])
            found.append(~hasher.runs(starts[long], starts[long] + length))
        yield at, np.concatenate(rows), np.concatenate(found)


def restored_words(texts: pa.Array, restorer: Restorer) -> pa.Array:
    """For each text, what its disguised words stand for, joined by spaces."""
    out: list[list[str]] = [[] for _ in range(len(texts))]
    for at, data, offsets in text_chunks(texts):
        data = _LOWER[data]
        content = data.tobytes()
        for row, start, end in zip(*(x.tolist() for x in disguised(data, offsets, restorer.model))):
            word = content[start:end].decode()
            if (meant := restorer.restore(word)) != word:
                out[at + row].append(meant)
    return pa.array([" ".join(x) for x in out], pa.string())


@dataclass
class ToxicityModel:
    """The language model, the lexicon (sorted features and their precision) and the share of toxic texts without any."""

    language: np.ndarray
    features: np.ndarray
    precision: np.ndarray
    rest: float

    def score(self, texts: pa.Array, restorer: Restorer) -> np.ndarray:
        """The probability that each text is toxic: that not all of its marks mislead."""
        doubt = np.full(len(texts), np.log1p(-self.rest))
        pairs = []
        maybe = np.zeros(1 << 16, bool)
        maybe[self.features >> np.uint64(48)] = True
        for part in (texts, restored_words(texts, restorer)):
            for at, row, found in _marks(part):
                likely = maybe[found >> np.uint64(48)]
                row, found = row[likely], found[likely]
                place = np.minimum(np.searchsorted(self.features, found), max(0, len(self.features) - 1))
                known = self.features[place] == found if len(self.features) else np.zeros(0, bool)
                pairs.append(np.stack([row[known] + at, place[known]], 1))
        if pairs and len(found := np.unique(np.concatenate(pairs), axis=0)):
            np.add.at(doubt, found[:, 0], np.log1p(-self.precision[found[:, 1]]))
        return 1 - np.exp(doubt)


def _distinct_marks(texts: pa.Array, restorer: Restorer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) chunk by chunk, each pair once: first of the texts as they are, then of their restored words."""
    for part in (texts, restored_words(texts, restorer)):
        for at, row, features in _marks(part):
            order = np.lexsort((features, row))
            row, features = row[order] + at, features[order]
            fresh = np.r_[True, (row[1:] != row[:-1]) | (features[1:] != features[:-1])][: len(row)]
            yield row[fresh], features[fresh]


def count_marks(docs: DataFrame, names: np.ndarray, language: np.ndarray) -> np.ndarray:
    """In how many texts each of the marks ``names`` (sorted) occurs."""
    shared = docs.sparkSession.sparkContext.broadcast((names, language))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, model = shared.value
        restorer, total = Restorer(model), np.zeros(len(marks), np.int64)
        for batch in batches:
            for _, found in _distinct_marks(batch.column(0), restorer):
                place = np.minimum(np.searchsorted(marks, found), len(marks) - 1)
                total += np.bincount(place[marks[place] == found], minlength=len(marks))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["mark", "times"])

    total = np.zeros(len(names), np.int64)
    if len(names):
        rows = docs.select("text").mapInArrow(count, "mark long, times long").groupBy("mark").agg(F.sum("times").alias("times")).toArrow()
        total[rows["mark"].to_numpy()] = rows["times"].to_numpy()
    return total


def learn_lexicon(toxic: pa.Array, others: DataFrame, language: np.ndarray) -> ToxicityModel:
    """Choose the marks that explain the toxic texts; Spark counts how often the ``others`` have them."""
    pairs = list(_distinct_marks(toxic, Restorer(language)))
    row = np.concatenate([np.zeros(0, np.int64), *(rows for rows, _ in pairs)])
    names, feature, hits = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found for _, found in pairs)]), return_inverse=True, return_counts=True)
    frequent = hits >= MIN_TEXTS
    use = frequent[feature]
    row, feature = row[use], (np.cumsum(frequent) - 1)[feature[use]]
    names, hits = names[frequent], hits[frequent]
    precision = (hits + 0.5) / (hits + count_marks(others, names, language) + 1)
    use = (precision >= MIN_PRECISION)[feature]
    row, feature = row[use], feature[use]
    chosen, explained = [], np.zeros(len(toxic), bool)
    while len(row):
        texts_more = np.bincount(feature, minlength=len(names))
        best = int(np.argmax(texts_more))
        if texts_more[best] < MIN_TEXTS:
            break
        chosen.append(best)
        explained[row[feature == best]] = True
        left = ~explained[row]
        row, feature = row[left], feature[left]
    chosen = np.sort(np.array(chosen, np.int64))
    missed = int((~explained).sum())
    rest = (missed + 0.5) / (missed + others.count() + 1)
    return ToxicityModel(language, names[chosen], np.minimum(precision[chosen], 0.999), float(min(rest, 0.6)))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts of all ``docs`` and from at most ``rows`` of their labels (doc_id, toxic), never held-out ones."""
    marked = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("of"), "toxic").distinct()
    chosen = marked.orderBy(F.xxhash64("of"), "of", "toxic").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    language = language_model(count_characters(docs))
    toxic = sample.where("toxic = 1").select("text").toArrow().column("text").combine_chunks()
    return learn_lexicon(toxic, sample.where("toxic != 1"), language)


def _scores(docs: DataFrame, model: ToxicityModel, finish, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value.language)
        for batch in batches:
            yield finish(batch, shared.value.score(batch.column(at), restorer))

    return docs.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row.  A null or empty text has the score of a text without any mark."""
    add = lambda batch, scores: pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])
    return _scores(docs.select("doc_id", "text"), model, add, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    return _scores(docs, model, lambda batch, scores: batch.filter(pa.array(scores < threshold)), docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, with a lexicon learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity_scores(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
