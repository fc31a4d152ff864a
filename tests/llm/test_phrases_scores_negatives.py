"""Collocations, text scores and hard negatives, against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow.llm import collocations, context_tree, hard_negatives

RNG = np.random.default_rng(11)
# Made-up texts with odd rows: null, empty, marks only, one very long word, repeated rows.
TEXTS = [
    *(" ".join(RNG.choice(["New", "york", "city", "a", "of", "é", "x y"], 60)) + RNG.choice([".", ";\n", ""]) for _ in range(30)),
    None, "", " \t.\n!", "w" * 300_000, "new york\tCITY, new york city\r\nnew york", "new york\tCITY, new york city\r\nnew york",
]


@pytest.fixture()
def docs(spark):
    rows = [(i if i != 3 else None, text, [None, "en", "und", "fr"][i % 4], 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, f int").repartition(3)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected_collocations(texts, least, absorbed, most):
    counts = defaultdict(Counter)
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        found = []
        for words, a in f.items():
            longer = [v for k, v in f.items() if len(k) == 3 > len(words) and words in (k[:2], k[1:]) and v >= least]
            if len(words) > 1 and a >= least and not any(100 * v >= absorbed * a for v in longer):
                cuts = [(10**6 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


@pytest.mark.parametrize(("least", "absorbed", "most", "chunk"), [(3, 50, 2000, 1 << 20), (1, 90, 7, 100)])
def test_collocations_match_a_plain_count(docs, monkeypatch, least, absorbed, most, chunk):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(collocations, "SHARD_BYTES", 100_000)
    found = collocations.collocations(docs, least=least, absorbed=absorbed, most=most)
    expected = _expected_collocations([(r.lang, r.text) for r in docs.collect()], least, absorbed, most)
    assert sorted(map(tuple, found.collect())) == expected


def test_phrases_are_handed_on_one_length_at_a_time():
    """Phrases of all lengths together would take several times the memory."""
    found = collocations.phrases_in(pa.array(["a b c d"]), pa.array(["en"]), 3, 1)
    assert [batch["letters"].to_pylist() for batch in found] == [[b""], [b"abcd"], [b"a bb cc d"], [b"a b cb c d"]]


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text IS NULL")).count() == 0


def _plain_tree(train: list[bytes], texts: list[bytes]) -> list[float]:
    """log10 probabilities by the recursive definition of context-tree weighting, node by node."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(text):
        data = b"\xff" * 4 + text + b"\xff"
        for i in range(4, len(data)):
            for bit in range(8):
                yield data[i - 4 : i], (1 << bit) | (data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    for text in train:
        for context, known, bit in decisions(text):
            for depth in range(5):
                counts[context[4 - depth :], known][bit] += 1
    children = defaultdict(set)
    for context, known in list(counts):
        if context:
            children[context[1:], known].add((context, known))

    def own(node):
        zeros, ones = counts.get(node, (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    weighted = {}
    below = lambda node: sum(weighted[child] for child in children[node])
    for node in sorted(counts, key=lambda node: -len(node[0])):
        weighted[node] = own(node) if len(node[0]) == 4 else float(np.logaddexp(own(node), below(node)) - math.log(2))

    def chance(context, known, bit, depth):
        node = context[4 - depth :], known
        seen = counts.get(node, (0, 0))
        estimate = (seen[bit] + 0.5) / (sum(seen) + 1)
        if depth == 4:
            return estimate
        trust = 1 / (1 + math.exp(min(700, below(node) - own(node))))
        return trust * estimate + (1 - trust) * chance(context, known, bit, depth + 1)

    return [sum(math.log10(chance(*decision, 0)) for decision in decisions(text)) for text in texts]


@pytest.mark.parametrize("part", [8 << 20, 200])
def test_scores_match_the_recursive_definition(docs, monkeypatch, part):
    monkeypatch.setattr(context_tree, "PART_BYTES", part)
    monkeypatch.setattr(context_tree, "GROUP_STRINGS", 300)
    docs = docs.where("text IS NULL OR length(text) < 1000")
    trains = F.col("doc_id") % 3 != 1
    rows = docs.withColumn("own", F.coalesce(trains, F.lit(True))).collect()
    train = [_lower(r.text).encode() for r in rows if r.own]
    texts = [_lower(r.text).encode() for r in rows]
    found = context_tree.score_texts(docs, trains)
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.word_score, 6), round(r.score, 6)) for r in found.collect())
    counts = Counter(word for text in train for word in text.split()) + Counter({b"": len(train)})
    n, kinds = sum(counts.values()), len(counts)
    expected = []
    for row, text, score in zip(rows, texts, _plain_tree(train, texts), strict=True):
        own = [counts[word] for word in [*text.split(), b""]]
        base = sum(math.log10((c + 1) / (n + kinds + 1)) for c in own)
        expected.append((row.doc_id or -1, len(own), sum(c > 0 for c in own), n, round(base, 6), round(score, 6)))
    assert got == sorted(expected)


def test_a_chance_is_shared_out_among_all_bytes():
    text = b"\xff\xff\xff\xffabracadabra"
    seen = [int.from_bytes(text[i : i + 5]) for i in range(len(text) - 4)]
    strings = np.unique([*seen, *((int.from_bytes(b"abra") << 8) + np.arange(256))])
    _, _, chance = context_tree.subtrees(strings, np.array([seen.count(s) for s in strings]))
    after = (strings >> 8) == int.from_bytes(b"abra")
    assert chance[:, after].prod(0).sum() == pytest.approx(1)


def test_scores_without_texts_or_training(docs):
    assert context_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0
    found = context_tree.score_texts(docs.where("doc_id = 1"), F.lit(False)).first()
    assert (found.n_known, found.train_tokens, found.word_score) == (0, 0, 0)
    assert found.score == pytest.approx(-8 * (found.n_bytes + 1) * math.log10(2))


def test_estimates_follow_the_gamma_function():
    n = np.array([0, 1, 5, 65_535, 65_536, 65_537, 10**9])
    expected = [math.lgamma(a + 0.5) + math.lgamma(3.5) - math.log(math.pi) - math.lgamma(a + 4) for a in n]
    assert context_tree.log_estimate(n, np.full(len(n), 3)) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(("bucket", "block"), [(16_384, 4_096), (40, 7)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    vectors = np.floor(RNG.normal(size=(400, 6)) * RNG.choice([10, 60], (400, 1)) + 20).astype(int)
    vectors[50:120] = vectors[50]  # ties
    labels = RNG.choice([0, 0, 0, 1, 2], 400)
    rows = [(i, int(labels[i]), vectors[i].tolist(), "x") for i in range(400)]
    odd = [(None, 1, [1] * 6, "x"), (900, None, [1] * 6, "x"), (1000, 1, None, "x")]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, label int, v array<long>, row string")
    found = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, "vec_id", "label", "v", positives=4, negatives=3)
    expected = []
    scores = vectors @ vectors.T
    for a in range(0, 400, 10):
        ranked = sorted(range(400), key=lambda i: (-scores[a, i], i))
        for p in [i for i in ranked if labels[i] == labels[a] and i != a][:4]:
            bar = scores[a, p]
            near = [i for i in ranked if labels[i] != labels[a] and 80 * bar <= 100 * scores[a, i] <= 100 * bar][:3]
            expected += [(a, p, rank, i, bar, scores[a, i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True), "vec_id", "label", "v").count() == 0
