"""Duplicates, languages, quality, personal data and vector search, against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillflow.llm import langid, passages, phrase_dedup, pii, quality, simhash, suffix_dedup, topk
from tillflow.llm.components import components

RNG = np.random.default_rng(7)
WORDS = ["".join(RNG.choice(list("abcdefghijklmno"), RNG.integers(2, 9))) for _ in range(400)]


def _prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


SHARED = _prose(60)
BASE = _prose(300)
# Made-up texts: copies, near copies, a passage in several places, one repeated in itself, and odd rows.
TEXTS = [
    BASE, BASE, BASE.replace(BASE[500:510], "é", 1), _prose(50) + " " + SHARED + "\n" + _prose(40), SHARED + " " + _prose(30),
    _prose(10) + "\t" + SHARED + " " + SHARED, None, "", "short", "same " * 200, "é" * 400, _prose(80), _prose(5000),
]


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, copy string").repartition(4)


def _kept(units: list, size: int, seen: set) -> list:
    gone = np.zeros(len(units), bool)
    for at in range(len(units) - size + 1):
        window = tuple(units[at : at + size])
        gone[at : at + size] |= window in seen
        seen.add(window)
    return [unit for unit, out in zip(units, gone, strict=True) if not out]


def test_repeated_strings_go_and_the_first_stays(docs):
    found = suffix_dedup.repeated_strings(docs)
    got = {r.doc_id: r for r in found.withColumn("left", suffix_dedup.remaining(F.col("text"), F.col("repeated_spans"))).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        assert bytes(got[i].left) == bytes(_kept(list((text or "").encode()), suffix_dedup.LENGTH, seen))
        assert got[i].copy == "x"
    assert suffix_dedup.repeated_strings(docs.limit(0)).count() == 0


def test_repeated_phrases_go_and_the_first_stays(docs):
    found = phrase_dedup.repeated_phrases(docs)
    got = {r.doc_id: r.left for r in found.select("doc_id", phrase_dedup.remaining(F.col("text"), F.col("repeated_spans")).alias("left")).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        assert got[i].kept == " ".join(_kept((text or "").split(), phrase_dedup.WORDS, seen))


@pytest.mark.parametrize("batch_rows", [passages.BATCH_ROWS, 5])
def test_a_passage_in_many_surroundings_is_never_settled_at_once(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(passages, "MANY", 8, raising=False)
    monkeypatch.setattr(passages, "BATCH_ROWS", batch_rows)
    texts = [f"{_prose(12)} {SHARED} {_prose(25)}" for _ in range(60)] + [SHARED, SHARED + " " + SHARED]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)

    grams = [SHARED[at : at + 32].encode() for at in range(len(SHARED) - 31)]

    def bounded(pieces, windows, settle=suffix_dedup.equal_windows):
        assert max(sum(gram in piece for piece in pieces) for gram in grams) < 30
        return settle(pieces, windows)

    monkeypatch.setattr(suffix_dedup, "equal_windows", bounded)
    found = suffix_dedup.repeated_strings(docs)
    got = {r.doc_id: bytes(r.left) for r in found.select("doc_id", suffix_dedup.remaining(F.col("text"), F.col("repeated_spans")).alias("left")).collect()}
    seen = set()
    assert got == {i: bytes(_kept(list(text.encode()), suffix_dedup.LENGTH, seen)) for i, text in enumerate(texts)}
    found = phrase_dedup.repeated_phrases(docs)
    got = {r.doc_id: r.left.kept for r in found.select("doc_id", phrase_dedup.remaining(F.col("text"), F.col("repeated_spans")).alias("left")).collect()}
    seen = set()
    assert got == {i: " ".join(_kept(text.split(), phrase_dedup.WORDS, seen)) for i, text in enumerate(texts)}


def test_strings_are_compared_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(passages, "BATCH_SYMBOLS", 5000)
    monkeypatch.setattr(passages, "FEW_ROWS", 5, raising=False)
    shared = [_prose(25) for _ in range(30)]
    texts = [f"{_prose(9)} {passage} {_prose(9)}" for passage in shared * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)

    def bounded(pieces, windows, settle=suffix_dedup.equal_windows):
        assert sum(map(len, pieces)) < 10_000
        return settle(pieces, windows)

    monkeypatch.setattr(suffix_dedup, "equal_windows", bounded)
    found = suffix_dedup.repeated_strings(docs)
    got = {r.doc_id: bytes(r.left) for r in found.select("doc_id", suffix_dedup.remaining(F.col("text"), F.col("repeated_spans")).alias("left")).collect()}
    seen = set()
    assert got == {i: bytes(_kept(list(text.encode()), suffix_dedup.LENGTH, seen)) for i, text in enumerate(texts)}


def test_repeated_rows_do_not_remove_each_other(spark):
    text = _prose(40)
    rows = [(1, text), (1, text), (None, text), (2, "new " + text)]
    found = suffix_dedup.repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.repeated_spans is not None) for r in found) == [(0, False), (1, False), (1, False), (2, True)]


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_array_sorts_all_suffixes(letters):
    for n in (*range(12), 100, 301):
        text = RNG.integers(1, letters + 1, n)
        assert suffix_dedup.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_near_duplicate_groups_equal_all_pairs(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[i].print % 2**64 == prints[i]
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_prints_that_differ_in_four_bits_share_a_key_and_a_tree():
    for _ in range(200):
        a = RNG.integers(0, 2**63, 1)
        b = a ^ sum(1 << int(bit) for bit in RNG.choice(63, 4, replace=False))
        assert set(simhash.meeting_keys(a)[1]) & set(simhash.meeting_keys(b)[1])
    prints = np.array([0b0, 0b1111, 0b11111111, 2**40 - 1] * 20)  # a large group with two parts
    prints += np.arange(80) // 4 << 50
    first, second = simhash.trees(np.zeros(80, np.int64), prints, np.arange(80))
    assert len(first) <= 79 and len(set(first)) == len(first) and (first != second).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (3, 2)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_very_common_key_is_split_and_loses_no_link(spark):
    same_left = RNG.integers(0, 1 << 40, 6000, dtype=np.int64) << 23 | 5
    near = same_left[:50] ^ (1 << 24) ^ (1 << 37) ^ (1 << 50) ^ (1 << 61)
    prints = spark.createDataFrame([(i, int(x)) for i, x in enumerate([*same_left, *near])], "node long, print long")
    keyed = prints.select(F.lit(5).cast("long").alias("key"), "print", "node").repartition(4)
    finer = simhash.split_common_keys(keyed)
    assert finer.groupBy("key").count().agg(F.max("count")).first()[0] < 100
    assert simhash.split_common_keys(keyed, 10_000).count() == 6050
    links = {tuple(sorted(row)) for row in simhash.near_links(prints).collect()}
    assert {(i, 6000 + i) for i in range(50)} <= links


def test_quality_counts_and_verdict(spark, docs):
    junk = " ".join(f"{word}$$$ ###" for word in WORDS[:150])
    rows = docs.select("doc_id", "text", F.lit("en").alias("lang"))
    more = spark.createDataFrame([(90, junk, "en"), (91, "the cat is | on\nthe cat is\n\nthe cat is", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.with_verdict(quality.measures(rows.union(more))).collect()}
    for i, text in [*enumerate(TEXTS), (90, junk), (91, "the cat is | on\nthe cat is\n\nthe cat is")]:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        counts = Counter(windows)
        again = {at + k for at, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    assert found[91].n_dup_lines == 1 and found[91].n_symbols == 1
    assert found[11].kept and not found[90].kept and not found[7].kept


ENGLISH = "the of and to in a is that for it as was with be by on not he his this"
ITALIAN = "di e il la che in a per un del non sono una con si da come le dei nel"


def _sentences(common: str, n: int) -> str:
    """Made-up running text: every third word is a common one."""
    return " ".join(str(RNG.choice(common.split() if i % 3 == 0 else WORDS)) for i in range(n))


def test_long_texts_without_common_words_are_not_kept(spark):
    rows = [(i, _sentences(ENGLISH, 300), "en") for i in range(30)]
    rows += [(i, _sentences(ITALIAN, 300), "it") for i in range(30, 60)]
    rows += [(100, _prose(1000), "en"), (101, _prose(1000), "it"), (102, _sentences(ENGLISH, 60), "en"), (103, _prose(1000), None)]
    rows += [(104, _sentences(ITALIAN, 200), None), (105, _sentences(ITALIAN, 200), "en"), (106, "et ord", "da")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.with_verdict(quality.measures(docs)).collect()}
    assert sorted(i for i, row in found.items() if not row.kept) == [100, 101, 103, 105, 106]
    alone = quality.with_verdict(quality.measures(docs.where("doc_id = 101"))).first()
    assert alone.kept and alone.word_distance is None
    assert set(quality.common_words(docs)["it"]) == set(ITALIAN.split())


def test_distances_equal_the_formula(spark):
    rows = [(i, _sentences(ENGLISH, 80 + i), "en") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    common = quality.common_words(docs)["en"]

    def bins(text: str) -> np.ndarray:
        words = text.lower().split()
        return np.array([*(words.count(word) for word in common), sum(word not in common for word in words)], float)

    own = {i: bins(text) for i, text, _ in rows}
    for row in quality.with_verdict(quality.measures(docs)).collect():
        p, q = own[row.doc_id], sum(own.values()) - own[row.doc_id]
        p, q = p / p.sum(), q / q.sum()
        entropy = lambda x: -sum(v * np.log2(v) for v in x if v)
        assert row.word_distance == pytest.approx(np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2), abs=1e-9)


def test_letters_are_held_against_texts_of_the_same_language(spark):
    alphabet = [chr(code) for code in range(0x5D0, 0x5EB)]
    hebrew = lambda: " ".join("".join(RNG.choice(alphabet, RNG.integers(2, 9))) for _ in range(120))  # made-up words
    rows = [(i, _sentences(ENGLISH, 300), "en") for i in range(40)] + [(i, hebrew(), "he") for i in range(40, 80)]
    rows += [(90, hebrew(), None), (91, hebrew(), "en"), (92, " ".join(map(str, range(10**6, 10**6 + 120))), "he")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.with_verdict(quality.measures(docs)).collect()}
    assert [i for i, row in found.items() if not row.kept] == [91, 92]
    assert quality.with_verdict(quality.measures(docs.limit(0))).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).where("lang IS NOT NULL")
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = langid.fit(docs.where(~held_out))
    rows = docs.where(held_out).select("lang", model.predict(F.col("text")).alias("found")).collect()
    assert len(rows) > 200 and np.mean([r.lang == r.found.lang for r in rows]) > 0.97
    assert model.decide([None, "", "12 !?"])[0] == ["und"] * 3
    assert langid.fit(docs.limit(0)).decide(["text"])[0] == ["und"]


def test_every_label_is_learned(spark):
    labels = [f"x{i:03}" for i in range(130)]
    rows = [(i, f"{_prose(5)} {label}", label) for i, label in enumerate(labels)]
    model = langid.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(code for family in model.families for code in family) == labels


def test_samples_are_bounded_and_copies_count_once(spark):
    rows = [(f"text {i}", "en") for i in range(5000)] + [("a copy", "en")] * 3000 + [("ein Text", "de")] * 2
    found = Counter(r.lang for r in langid.sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect())
    assert 100 <= found["en"] < 200 and found["de"] == 1


def test_personal_data_patterns_and_model(spark):
    # Invented people and numbers.
    text = "Mail a.b@c.de_x@y.org, call +1 (555) 010-9999 from 10.0.0.256 or 10.0.0.25. Card 4111 1111 1111 1111; ask Dr. Susan Lee, ssn 521-12-9087."
    row = spark.createDataFrame([(text,), (None,)], "text string").select(
        pii.personal_data(F.col("text")).alias("found"), pii.redacted(F.col("text")).alias("clean")
    ).collect()
    found = [(s.kind, text[s.start : s.end]) for s in row[0].found]
    assert found == [
        ("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("name", "Susan Lee"), ("national_id", "521-12-9087"),
    ]
    assert row[0].clean.endswith("Card [CARD]; ask Dr. [NAME], ssn [NATIONAL_ID].")
    assert row[1].found == [] and row[1].clean is None


def test_largest_products_equal_brute_force(spark):
    vectors = [RNG.normal(size=8).tolist() for _ in range(300)]
    vectors[5] = vectors[6] = vectors[7]
    vectors += [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [], [2.0]]
    df = spark.createDataFrame([*enumerate(vectors), (None, [9.0] * 8)], "id long, v array<float>")
    best = topk.top_inner_products(topk.integer_vectors(df, "v"), F.col("id") % 7 == 0, 5, "id", "v")
    got = best.collect()
    assert best.count() == len(got)
    whole = {i: np.floor(64 * np.array(np.float32(v + [0.0] * (8 - len(v))), float)) for i, v in enumerate(vectors) if i < 300 or i > 303}
    expected = []
    for i in (i for i in whole if i % 7 == 0):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert topk.top_inner_products(topk.integer_vectors(df.limit(0), "v"), F.col("id") % 7 == 0, 5, "id", "v").count() == 0
