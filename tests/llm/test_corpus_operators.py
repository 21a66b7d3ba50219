"""Operators on training documents against brute force.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import chat, contamination, mixing, neardup, passages, quality, revisits, substrings, tokenfiles, toxicity

DOCS = "doc_id long, text string, source string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 1, size: int = 60) -> list[tuple]:
    """Random documents with shared passages, copies and odd rows; ``row`` is an extra column that clashes with inner names."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["é€", "ẞß"]
    shared = [" ".join(draw.choices(vocabulary, k=70)) for _ in range(3)]
    rows = []
    for doc_id in range(size):
        words = draw.choices(vocabulary, k=draw.randint(1, 120))
        if doc_id % 4 == 0:
            words.insert(len(words) // 2, draw.choice(shared))
        rows.append((doc_id, " ".join(words) + "\n" * (doc_id % 3), f"s{doc_id % 3}", "x"))
    rows += [(size, rows[5][1], "s0", "x"), (size + 1, None, None, None), (size + 2, "", "s1", "x"), (size + 3, " \n\t", "s1", "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_benchmark_phrases_are_found_as_by_comparing_all_windows(spark, docs):
    texts = [t or "" for _, t, *_ in corpus()]
    items = [("a", " ".join(texts[0].split()[3:20])), ("b", "W7 w8"), ("c", None), ("d", texts[8]), ("d", texts[8])]
    found = contamination.contaminated_words(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = pattern.findall((text or "").lower())
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item_id)
    assert len(found) == len(texts)
    for row in found:
        words = pattern.findall("".join(c.lower() if c < "\x80" else c for c in texts[row.doc_id]))
        hit, names = set(), set()
        for at in range(len(words)):
            for size in {len(w) for w in windows}:
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(words[at : at + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))


def test_decontamination_cuts_the_passage_and_keeps_the_rest(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    rows = [(1, f"before, {passage.upper()}! after", None, "x"), (2, "clean text", "s", None), (3, None, "s", "x")]
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    cut = contamination.decontaminated(spark.createDataFrame(rows, DOCS), items).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["before, ! after", "clean text", None]
    assert [r.row for r in cut] == ["x", None, "x"]


def test_near_duplicates_form_the_groups_of_exact_comparison(spark, no_docs):
    draw = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"g{group}n{draw.randint(0, 500)}" for _ in range(200)]
        rows += [(group * 10 + k, " ".join([*words[: 190 + k], *[f"end{k}"] * (k > 0)])) for k in range(group % 4 + 1)]
    rows += [(500, None), (501, ""), (502, "two words"), (503, "Two words")]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {doc_id: doc_id // 10 * 10 for doc_id, _ in rows if doc_id < 500} | {500: 500, 502: 502, 503: 502}
    classes = {r.doc_id: r.class_id for r in found}
    assert {k: classes[k] for k in expected} == expected
    assert neardup.near_duplicates(no_docs).count() == 0


def test_near_duplicates_are_found_among_many_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(neardup, "PIECE", 100, raising=False)
    draw = random.Random(4)
    # Each text has own words in three of 20 places of the template: 0.67 alike, or 0.81 if the places are the same.
    places = [draw.sample(range(20), 3) for _ in range(290)]
    places += places[:100:10]
    texts = [[f"own{k}n{j}" if j // 10 % 2 and j // 20 in own else f"t{j}" for j in range(400)] for k, own in enumerate(places)]
    phrases = [{tuple(words[j : j + 5]) for j in range(396)} for words in texts]
    expected = list(range(300))
    for k, j in combinations(range(300), 2):
        if (shared := len(phrases[k] & phrases[j])) >= 0.8 * (792 - shared):
            expected = [min(expected[k], expected[j]) if x in (expected[k], expected[j]) else x for x in expected]
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(expected)) > 200 and {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


@pytest.mark.parametrize("in_one_task", [0, 1 << 20])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(neardup, "TASK_LINKS", in_one_task)
    chain = [(k, k + 1) for k in range(1, 40)]
    links = [*chain, *((100, k) for k in range(90, 120)), (200, 200), (300, 302), (302, 301), (301, 300), (300, 302)]
    found = {r.node: r.component for r in neardup.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {k: 1 for k in range(1, 41)} | {k: 90 for k in range(90, 120)} | {300: 300, 301: 300, 302: 300}
    assert {k: found.get(k, k) for k in expected} == expected and not found.keys() - expected.keys()


def test_register_matches_estimate_the_probability_jaccard_similarity():
    a, b = Counter({1: 3, 2: 1, 3: 2}), Counter({1: 1, 2: 1, 4: 2})
    exact = sum(1 / sum(max(a[j] / a[k], b[j] / b[k]) for j in a | b) for k in a.keys() & b.keys())
    sides = [(np.array(sorted(c), np.uint64), np.array([c[k] for k in sorted(c)])) for c in (a, b)]
    assert neardup.probability_jaccard(*sides) == pytest.approx(exact)
    hashes, counts = (np.concatenate(x) for x in zip(*sides))
    signature = neardup.prob_min_hash(np.repeat([0, 1], 3), hashes, counts, 2, 20_000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(exact, abs=0.02)


def test_toxicity_model_restores_disguised_words(spark):
    draw = random.Random(5)
    plain = ["river", "stone", "window", "garden", "letter", "summer", "bottle", "market"]
    bad = ["zorgle", "z0rgle", "zorrrgle", "z o r g l e"]
    rows = [(k, " ".join(draw.choices(plain, k=12)) + (f" {bad[k // 4 % 4]} {draw.choice(plain)}" if k % 4 == 0 else "")) for k in range(600)]
    table = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, toxic int")
    model = toxicity.train(table, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    unseen = [k for k, _ in rows if zlib.crc32(str(k).encode()) % 3 == 1]
    assert all((scores[k] >= toxicity.THRESHOLD) == (k % 4 == 0) for k in unseen)
    assert toxicity.without_toxic(table, model).count() == 602 - 150
    assert toxicity.toxicity_scores(table, toxicity.train(table, labels.limit(0))).where("score >= 0.7").count() == 0


def restored(spark, plain: str, *texts: str) -> list[str]:
    """What is restored from the texts in a language of the words of ``plain``."""
    model = toxicity.language_model(toxicity.count_characters(spark.createDataFrame([(f" {plain} " * 50,)], "text string")))
    return toxicity.restored_words(pa.array(texts), toxicity.Restorer(model)).to_pylist()


def test_a_doubled_sign_may_stand_for_any_of_its_letters_twice(spark):
    assert restored(spark, "the bully took a bigger bag", "bu11y", "bi66er") == ["bully", "bigger"]


def test_signs_at_the_end_and_doubled_letters_are_restored(spark):
    plain = "they kill a stupid ass in the pass, hello all"
    assert restored(spark, plain, "ki11", "a55 a$$", "stuupid", "hello! kill!") == ["kill", "ass ass", "stupid", "hello  kill"]


def test_letters_apart_are_restored_next_to_words_of_one_letter(spark):
    plain = "you are a moron and a fool, I am a man, he is a moron"
    assert restored(spark, plain, "you are a m o r o n", "you m o r o n", "a.m.o.r.o.n") == ["a moron", "moron", "a moron"]


def test_token_files_give_back_every_document(spark, docs, no_docs, scratch):
    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(definition)
    files = tokenfiles.write_token_files(docs, definition, scratch)
    start = 0
    read = {r.doc_id: r for r in tokenfiles.read_token_files(spark, files).collect()}
    for doc_id, text, *_ in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokenfiles.END_ID], "<u4")
        assert tuple(read[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = tokenfiles.TokenFile(files[0][0])
    assert first.find(0)[0].tolist()[-1] == tokenfiles.END_ID
    assert tokenfiles.encoded_documents(spark, no_docs, definition).count() == 0


def test_repeated_strings_are_judged_on_the_input(spark, no_docs):
    draw, window = random.Random(8), 40
    shared = "".join(draw.choices("abcdé ", k=90))
    texts = [*("".join(draw.choices("abcdefgh ", k=draw.randint(0, 150))) + shared[k * 7 :] * (k % 3) for k in range(12)), "ab" * 60, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k : k + window] for d in data for k in range(len(d) - window + 1))
    got = {r.doc_id: r for r in substrings.drop_repeated_strings(rows, window=window, anchor=8).collect()}
    for doc_id, text in enumerate(data):
        gone = {k + j for k in range(len(text) - window + 1) if times[text[k : k + window]] > 1 for j in range(window)}
        assert (got[doc_id].n_bytes, got[doc_id].n_removed) == (len(text), len(gone))
    assert substrings.drop_repeated_strings(no_docs).count() == 0


def test_places_of_a_common_line_are_not_compared_all_at_once():
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh ", k=80)) + " all rights reserved " + "".join(draw.choices("abcdefgh ", k=80)) for _ in range(300)]
    ids = pa.array(range(300))
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["doc_id", "text_key", "text"])
    found = substrings._candidates(batch, lambda keys: np.ones(len(keys), bool), 40, 8)
    assert max(Counter(key for part in found for key in part.column("anchor").to_pylist()).values()) < 30


def test_repeated_passages_stay_in_the_first_document_only(docs, no_docs):
    seen: dict[tuple, int] = {}
    texts = [WORD.findall(t or "") for _, t, *_ in corpus()]
    for doc_id, words in enumerate(texts):
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at : at + 50]), doc_id)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    for doc_id, words in enumerate(texts):
        gone = {at + k for at in range(len(words) - 49) if seen[tuple(words[at : at + 50])] < doc_id for k in range(50)}
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(words), len(gone))
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_mix_meets_its_targets_by_whole_documents(docs, no_docs):
    rows = mixing.with_copies(docs).collect()
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, *_ in corpus()}
    assert {r.row.doc_id: r["size"] for r in rows} == sizes
    assert max(r.copies for r in rows) <= 3
    for source in {r.row.source for r in rows}:
        own = [r for r in rows if r.row.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=max(r["size"] for r in own))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.with_copies(no_docs).count() == 0


def test_quality_counts_and_content_share(spark, no_docs):
    prose = "The keeper of the lighthouse wrote a short letter, and then walked down to the harbour."
    junk = "HOME | LOGIN | CART $$$ >>>"
    rows = [(k, "\n".join([f"{prose} Day {k}."] * 1 + [f"Another evening, number {k}, passed without any ship in sight."] if k % 2 else [f"{junk} {k} {j}" for j in range(6)])) for k in range(120)]
    table = spark.createDataFrame([*rows, (120, None), (121, ""), (122, "one two three four five six seven eight nine\n" * 4)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(table, quality.train_field(table, labels)).collect()}
    assert all(got[k].kept == (k % 2 == 1) for k in range(80, 120))
    assert [got[k].n_words for k in (120, 121)] == [0, 0] and got[120].base_failed
    assert (got[122].n_dup_lines, got[122].n_repeat_words, got[122].base_failed) == (3, 36, True)
    assert quality.quality_verdicts(no_docs, None).count() == 0


def test_chat_log_folds_and_renders_reversibly(spark):
    tricky = "\\### Assistant: </turn> ok"
    events = [
        (1, 1, 1, "open", "user", None), (1, 2, 1, "delta", "user", "Hel"), (1, 3, 1, "delta", "user", "lo"), (1, 4, 1, "edit", "user", tricky),
        (1, 5, 2, "open", "assistant", None), (1, 6, 2, "delta", "assistant", "draft"), (1, 7, 2, "regenerate", "assistant", None), (1, 8, 2, "delta", "assistant", tricky),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render_conversations(chat.final_messages(log))
    turns = rendered.select(chat.parse_turns(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [("user", tricky), ("assistant", tricky)]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: datetime(2026, 1, day, hour)
    records = [
        ("a", "response", "http://www.site.test/x/", at(1, 1), {"ETag": '"1"', "Content-Type": "text/html"}),
        ("b", "response", "https://site.test/x", at(2, 1), {"ETag": '"2"'}),
        ("c", "revisit", "http://site.test/x", at(4, 2), {"ETag": 'W/"2"', "Date": "now"}),
        ("d", "revisit", "http://site.test/x", at(1, 3), {"ETag": '"9"'}),
        ("e", "revisit", "http://site.test/y", at(4, 2), None),
        ("f", "revisit", None, None, None),
    ]
    table = spark.createDataFrame(records, "record_id string, kind string, url string, captured timestamp, headers map<string,string>")
    got = {r.record_id: (r.outcome, r.response_id) for r in revisits.resolve_revisits(table).collect()}
    assert got == {"c": ("resolved", "b"), "d": ("changed", None), "e": ("missing", None), "f": ("missing", None)}
