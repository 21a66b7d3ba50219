"""Token counts, importance weights and source prices against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import divergence, importance, pieces, tokencounts, tokenfiles

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n long"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PARTS = ["the", " ", " ", "  ", "\n", "\t", "'s", "'re", "'ll", "'", "'T", "12", "³", "é", "中文字", "<|endoftext|>", "aaaa", "!!", "don't", "internationalization", "\x1c", "_", "----", "\x85", "🙂", "<|endof"]


def odd_texts(size: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(size)]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(DEFINITION)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(7)
    vocabulary = ["River", "stone", "été", "a", "b2", "ZOO", "x-y", "ß"] + [f"w{chr(97 + k)}" for k in range(20)]
    out = [(k, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60))), "en" if k % 3 else "de", f"s{k * k % 5}", k) for k in range(150)]
    return [*out, (150, None, None, None, 1), (151, "", "en", "empty", 1), out[3], (152, "stone " * 3000, "en", "s1", None)]


def test_every_prefix_has_the_count_that_the_tokenizer_gives(spark, tokenizer):
    texts = [*odd_texts(400), "supercalifragilistic" * 30, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in tokencounts.prefix_tokens(table, DEFINITION).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        ends = range(1, len(text) + 1)
        assert got[k].prefix_tokens == [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in ends]
        assert (got[k].n_bytes, got[k].n_tokens) == (len(text.encode()), got[k].prefix_tokens[-1] if text else 0)


def test_texts_are_cut_to_a_budget_without_encoding_them_again(spark, tokenizer):
    texts = ["a river of stones, and internationalization", "", "x"]
    table = tokencounts.prefix_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), DEFINITION)
    cut = {r.doc_id: r.fits for r in table.select("doc_id", tokencounts.fitting_characters("prefix_tokens", 4).alias("fits")).collect()}
    counts = [len(tokenizer.encode(texts[0][:k]).ids) for k in range(len(texts[0]) + 1)]
    assert cut == {0: max(k for k, n in enumerate(counts) if n <= 4), 1: 0, 2: 1}


def test_ids_of_remembered_pieces_are_those_of_the_library(tokenizer):
    encoder, texts = tokenfiles.PieceEncoder(tokencounts.tokenizer_definition(DEFINITION)), odd_texts(500, seed=2)
    encoder.table.limit = 40  # the table is trimmed again and again
    for at in range(0, 500, 50):
        for text, ids in zip(texts[at : at + 50], encoder.encode(texts[at : at + 50])):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.table.hashes) < 200


def test_long_texts_come_in_chunks_of_their_own():
    assert [(r.start, r.stop) for r in pieces.text_runs(["ab", "c", "d" * 9, "", "e"], 3)] == [(0, 2), (2, 3), (3, 5)]


def features(text: str | None) -> tuple[int, Counter]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(found[k : k + n]) for n in (1, 2, 3) for k in range(len(found) - n + 1)]
    return len(found), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_documents_are_drawn_by_their_exact_weights(spark, rows):
    target = [("river stone été",), ("ZOO a a a",), (None,)]
    corpus, wanted = [(doc_id, *features(text)) for doc_id, text, *_ in rows], sum((features(t)[1] for t, in target), Counter())
    seen = sum((counts for *_, counts in corpus), Counter())
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (seen.total() + 10_000) / ((seen[k] + 1) * (wanted.total() + 10_000)))) for k in range(10_000)]
    expected = []
    for doc_id, n_words, counts in corpus:
        weight = sum(gain[k] * n for k, n in counts.items())
        noise = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((doc_id, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), n_words))
    able = sorted((-row[3], row[0]) for row in expected if row[4] >= 20)
    drawn = able[: 20 * len(able) // 100]
    got = importance.resampled(spark.createDataFrame(rows, DOCS), spark.createDataFrame(target, "text string"), percent=20).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(row[:4] for row in expected)
    assert sorted((r.rank, -r.score, r.doc_id) for r in got if r.rank) == [(k + 1, *row) for k, row in enumerate(drawn)]


def test_bit_planes_add_up_to_exact_sums():
    draw = np.random.default_rng(1)
    gains, counts = draw.integers(-9000, 9000, importance.BUCKETS), draw.integers(0, 70_000, (5, importance.BUCKETS))
    assert importance.GainPlanes(gains).weights(counts).tolist() == (counts @ gains).tolist()
    assert importance.GainPlanes(gains * 0).weights(counts).tolist() == [0] * 5


def test_nothing_is_drawn_from_an_empty_table(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert importance.resampled(nothing, nothing).count() == 0
    assert divergence.source_divergence(nothing).count() == 0
    assert tokencounts.prefix_tokens(nothing, DEFINITION).count() == 0


@pytest.mark.parametrize("block_counts", [1 << 18, 20])
def test_sources_are_priced_as_by_comparing_all_terms(spark, rows, block_counts):
    least, top, expected = 12, 4, set()
    for lang in {r[2] or "" for r in rows}:
        texts: dict[str, Counter] = {}
        in_docs: Counter = Counter()
        for _, text, own, source, _ in rows:
            if (own or "") == lang:
                found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
                texts.setdefault(source or "", Counter()).update(found)
                in_docs.update({*found})
        kept = [term for term, n in in_docs.items() if n >= least]

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {s: share(c) for s, c in texts.items()}, share(sum(texts.values(), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source)
            terms = sorted((whole[t] - p[t], t.encode(), t) for t in kept if texts[source][t] and p[t] > whole[t])[:top]
            expected |= {(lang, source, "pair", other, -value, k + 1) for k, (value, other) in enumerate(pairs)}
            expected |= {(lang, source, "term", term, -value, k + 1) for k, (value, _, term) in enumerate(terms)}
    table = spark.createDataFrame(rows, DOCS).withColumn("total", F.lit(1))
    got = [tuple(r) for r in divergence.source_divergence(table, least, top, block_counts).collect()]
    assert len(got) == len(expected) > 30 and set(got) == expected


def test_shares_stay_exact_for_large_counts():
    counts, totals = np.array([3 * 10**14, 0, 7]), np.array([9 * 10**14, 9 * 10**14, 11])
    assert divergence.shares(counts, totals, 1000).tolist() == [1 + 10**9 * (c + 5) // (t + 5000) for c, t in zip(counts.tolist(), totals.tolist())]
