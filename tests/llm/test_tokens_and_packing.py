"""Tokenizing, packing and archives, against the libraries and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import packing, warc
from tillflow.llm.bpe import SPLIT_PATTERN, ByteBpe, safe_chunks

TEXTS = [None, "", " ", "It's 12 o'clock,  it's\n\n late ", "héé Ünï İ ς Σ 漢字 🙂", "a" * 5000, "x y\x1c z\x85\xa0" * 300,
         "same text twice", "same text twice", "The CAT's 1st ½ × ÷ ſ ŉ", "word " * 9000]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")


def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    ids = docs.select(bpe.encode(F.col("text")).alias("ids"))
    plan = ids.select(F.size("ids"), bpe.decode(F.col("ids")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(text") == 1
    assert docs.limit(0).select(bpe.decode(bpe.encode(F.col("text")))).count() == 0
    rows = docs.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids"))).collect()
    for row in rows:
        assert row.ids == (None if row.text is None else plain.encode_ordinary(row.text))
        assert row.back == (None if row.text is None else row.text.encode())


def test_chunks_are_cut_before_a_space_after_a_character():
    text = "ab  cd e\t f" * 50
    chunks = list(safe_chunks(text, 7))
    assert "".join(chunks) == text and len(chunks) > 10
    assert all(a[-1].strip() and b[0] == " " for a, b in zip(chunks, chunks[1:], strict=False))


def test_pieces_hold_the_library_ids_and_fill_sequences_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, keep_ids=True)).collect()
    found = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        assert row.start == len(found[row.doc_id]) // 4 and row.ids_crc32 == zlib.crc32(row.ids)
        found[row.doc_id] += row.ids
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == np.array(ids, "<u4").tobytes()
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_length_and_pairs_large_pieces(seed):
    rng = np.random.default_rng(seed)
    counts = Counter(rng.integers(1, 101, 3000).tolist())
    plan = sorted(packing.plan_sequences(counts, 100))
    used, placed, large = Counter(), Counter(), Counter()
    for i, (length, first, per, sequence, _) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for rank in range(first, end):
            used[sequence + (rank - first) // per] += length
            large[sequence + (rank - first) // per] += 3 * length > 100
        placed[length] += end - first
    assert placed == counts and max(used.values()) <= 100 and max(large.values()) <= 2
    # Large pieces decide how many sequences are needed: halves and more cannot share one.
    assert len(used) <= 1.03 * max(sum(k * n for k, n in counts.items()) / 100, sum(n for k, n in counts.items() if k > 50))


def test_archives_round_trip_with_revisits(spark, scratch):
    long = "<p>é</p>" * 50
    rows = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), f"file://{scratch}/warc", archive_bytes=300)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    kinds = {i: (r.record_type, r.refers_to) for i, r in got.items()}
    assert kinds == {1: ("response", None), 2: ("revisit", 1), **{i: ("response", None) for i in (3, 4, 5)}}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[page_id].payload == (None if page_id == 2 else data)
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), f"file://{scratch}/none")).count() == 0


def test_a_damaged_record_is_noticed():
    row = {"page_id": 1, "url": "u", "html": "text", "digest": "0" * 64, "first_id": None}
    member = zlib.decompress(warc.page_record(row, "2024-01-01T00:00:00Z"), 31)
    with pytest.raises(ValueError, match="does not match"):
        warc.parse_record(bytearray(member))


def test_repeated_pages_and_addresses_of_archives(spark, scratch):
    rows = [(1, None, "x" * 200), (1, None, "x" * 200), (2, None, "x" * 200), (2, None, "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(warc.with_revisits(pages), f"file://{scratch}/again"))
    got = sorted((r.page_id, r.record_type, r.refers_to or 0) for r in found.collect())
    assert got == [(1, "response", 0)] * 2 + [(2, "revisit", 1)] * 2
    assert warc.arrow_uri("s3a://bucket/a") == "s3://bucket/a" and warc.arrow_uri("file:///s3a://b") == "file:///s3a://b"
