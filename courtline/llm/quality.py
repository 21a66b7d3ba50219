"""Keep documents that are mostly content, line by line.

Lines are labelled content or boilerplate by a linear-chain conditional random field:
features of a line say how much it looks like prose, transitions say that neighbours tend
to agree, and Viterbi decoding finds the likeliest labels of the whole document.  The
share of words in content lines decides whether a document stays.

The field is trained here, on lines of documents whose quality is labelled.  A low
label says little about a single line, so the lines of such documents are first taken
as boilerplate and then relabelled by the field itself before it is trained again.
Short and repetitive documents fail beforehand by plain counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.textscan import RunHasher, byte_hasher, covered, fits, text_chunks, words

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30
#: A document stays if at least this share of its words lies in content lines.
MIN_CONTENT = 0.5
#: Labelled documents that the field is trained on, at most; chosen by a hash of their id.
TRAINING_ROWS = 4_000
#: Lines that a training sequence has at most; longer documents are cut for training only.
SEQUENCE_LINES = 64

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, [*b"#*$%&|<>"])
#: Bytes that the features of a line count for each of its words or characters.
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "symbols": _SYMBOLS,
    "exclamations": _BYTES == ord("!"),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "commas": np.isin(_BYTES, [*b",;:"]),
    "stops": np.isin(_BYTES, [*b".?"]),
    "brackets": np.isin(_BYTES, [*b"{}[]()=/_\\"]),
}


@dataclass
class Lines:
    """The lines with a word of some texts: their features, numbers of words, and each text's first line."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(again, shared): whether a hash came before in its text, and whether it comes more than once."""
    order = np.lexsort((hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again, shared = np.zeros(len(text), bool), np.zeros(len(text), bool)
    again[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return again, shared


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    """Plain counts of each text, and its lines."""
    starts, ends, first = words(data, offsets)
    hasher, texts = byte_hasher(data), len(offsets) - 1
    word_hashes, word_text = hasher.runs(starts, ends), np.repeat(np.arange(texts), np.diff(first))
    total = lambda flags, cuts: np.diff(np.r_[0, np.cumsum(flags)][cuts])

    window = np.flatnonzero(fits(first, REPEAT_WORDS, len(starts)))
    _, shared = _repeats(word_text[window], RunHasher(word_hashes).runs(window, window + REPEAT_WORDS))
    repeated = covered(len(starts), window[shared], window[shared] + REPEAT_WORDS)

    breaks = np.flatnonzero(data == 0x0A)
    cuts = np.unique(np.r_[offsets[:-1], breaks + 1, len(data)])
    begin, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == 0x0A)
    from_word, to_word = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = to_word > from_word
    begin, end, from_word, to_word = begin[full], end[full], from_word[full], to_word[full]
    line_text, sizes = np.searchsorted(offsets, begin, "right") - 1, to_word - from_word
    again, _ = _repeats(line_text, hasher.runs(begin, end))
    line_first = np.searchsorted(line_text, np.arange(texts + 1))

    characters = np.cumsum(np.r_[0, (data & 0xC0) != 0x80])
    in_words = characters[ends] - characters[starts]
    counts = {
        "n_words": np.diff(first),
        "word_chars": total(in_words, first),
        "n_symbols": total(_SYMBOLS[data], offsets),
        "n_dup_lines": total(again, line_first),
        "n_repeat_words": total(repeated, first),
    }
    per_word = [np.diff(np.r_[0, np.cumsum(kind[data])][np.stack([begin, end])], axis=0)[0] / sizes for kind in _KINDS.values()]
    echo = np.r_[0, np.cumsum(np.r_[False, word_hashes[1:] == word_hashes[:-1]][: len(word_hashes)])]
    features = np.stack(
        [
            *per_word,
            np.log1p(sizes),
            (characters[end] - characters[begin]) / sizes,
            (echo[to_word] - echo[from_word]) / sizes,
            again,
            np.isin(data[end - 1], [*b".?!:"]),
        ],
        axis=1,
    ).astype(np.float64)
    return counts, Lines(features, sizes, line_first)


class ChainField:
    """A linear-chain conditional random field with the labels 0 (boilerplate) and 1 (content)."""

    def __init__(self, features: int):
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights, self.steps = np.zeros((features + 1, 2)), np.zeros((2, 2))

    def _scores(self, features: np.ndarray) -> np.ndarray:
        plain = np.clip((features - self.mean) / self.scale, -4, 4)
        return np.c_[plain, np.ones(len(plain))] @ self.weights

    def decode(self, lines: Lines) -> np.ndarray:
        """The likeliest labels of each text's lines, all texts side by side."""
        scores, lengths = self._scores(lines.features), np.diff(lines.first)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = lines.first[:-1][order], lengths[order]
        came, labels = np.zeros((len(scores), 2), np.int8), np.zeros(len(scores), np.int8)
        longest = int(lengths[0]) if len(lengths) else 0
        open_texts = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts with more lines than that
        best = np.zeros((len(lengths), 2))
        for line in range(longest):
            k = open_texts[line]
            at = first[:k] + line
            if line:
                paths = best[:k, :, None] + self.steps
                came[at] = paths.argmax(1)
                best[:k] = paths.max(1)
            best[:k] += scores[at]
        label = best.argmax(1).astype(np.int8)
        for line in range(longest - 1, -1, -1):
            at = first[: open_texts[line]] + line
            labels[at] = label[: len(at)]
            label[: len(at)] = came[at, labels[at]]
        return labels

    def fit(self, lines: Lines, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> None:
        """Climb the likelihood of the labels; sequences of up to SEQUENCE_LINES lines are handled side by side."""
        self.mean, self.scale = lines.features.mean(0), lines.features.std(0) + 1e-6
        plain = np.c_[np.clip((lines.features - self.mean) / self.scale, -4, 4), np.ones(len(labels))]
        begins = np.unique(np.concatenate([np.arange(a, b, SEQUENCE_LINES) for a, b in zip(lines.first, lines.first[1:])]))
        lengths = np.diff(np.r_[begins, len(labels)])
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        at = [begins[lengths > line] + line for line in range(int(lengths[0]))]
        truth = np.eye(2)[labels]
        pairs = sum(truth[a[: len(b)]].T @ truth[b] for a, b in zip(at, at[1:])) if len(at) > 1 else np.zeros((2, 2))
        moments = [np.zeros_like(x) for x in (self.weights, self.weights, self.steps, self.steps)]
        for turn in range(1, rounds + 1):
            scores, step = np.exp(plain @ self.weights - (plain @ self.weights).max(1, keepdims=True)), np.exp(self.steps)
            forward, backward, expected = np.empty_like(scores), np.ones_like(scores), np.zeros((2, 2))
            for line, here in enumerate(at):
                value = scores[here] if not line else (forward[at[line - 1][: len(here)]] @ step) * scores[here]
                forward[here] = value / value.sum(1, keepdims=True)
            for line in range(len(at) - 1, 0, -1):
                here, before = at[line], at[line - 1][: len(at[line])]
                value = (scores[here] * backward[here]) @ step.T
                joint = forward[before][:, :, None] * step * (scores[here] * backward[here])[:, None, :]
                expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
                backward[before] = value / value.sum(1, keepdims=True)
            share = forward * backward
            share /= share.sum(1, keepdims=True)
            slopes = plain.T @ (truth - share) / len(labels) - decay * self.weights, (pairs - expected) / len(labels) - decay * self.steps
            for k, (parameter, slope) in enumerate(zip((self.weights, self.steps), slopes)):  # Adam
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * slope
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * slope**2
                parameter += rate * moments[2 * k] / (1 - 0.9**turn) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**turn)) + 1e-8)


def train_field(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ChainField | None:
    """Train on at most ``rows`` labelled documents (doc_id, quality 0 or 1); None if there are none with a line."""
    marked = labels.where("quality is not null").select(F.col("doc_id").alias("of"), "quality").distinct()
    chosen = marked.orderBy(F.xxhash64("of"), "of", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).orderBy(F.xxhash64("of"), "text").select("text", "quality").toArrow()
    parts = [measure(data, offsets)[1] for _, data, offsets in text_chunks(sample.column("text").combine_chunks())]
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.first) for p in parts)])
    if not sizes.sum():
        return None
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.sizes for p in parts]), np.r_[0, np.cumsum(sizes)])
    good = np.repeat(sample.column("quality").to_numpy().astype(np.int64), sizes)
    field = ChainField(lines.features.shape[1])
    field.fit(lines, good)
    field.fit(lines, np.maximum(good, field.decode(lines)))
    return field


def quality_verdicts(docs: DataFrame, field: ChainField | None) -> DataFrame:
    """Counts, content share and verdict of each document.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty text has no
    words and fails by its counts.  Without a field all lines are content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                found, lines = measure(data, offsets)
                content = lines.sizes * (shared.value.decode(lines) if shared.value else 1)
                share = np.diff(np.r_[0, np.cumsum(content)][lines.first]) / np.maximum(1, found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(share)), *(pa.array(found[c].astype(np.int64)) for c in counts), pa.array(share)], ["doc_id", *counts, "content_share"]
                )

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, content_share double"
    return (
        docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, with a field trained on the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_verdicts(docs, train_field(docs, labels))
