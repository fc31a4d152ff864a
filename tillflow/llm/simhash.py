"""Near-duplicate documents by SimHash, found through the Golay code.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Two documents are linked if their 64-bit
fingerprints differ in few bits, and groups are what links connect.

Near fingerprints meet through keys.  The binary Golay code has a codeword
within 3 bits of every 23-bit word, and two words that differ in up to 2
bits always share a codeword within 4 bits of both.  A fingerprint is cut
into two such words and a rest of 18 bits.  If at most 4 bits differ, then

* the rest is equal, and one of the words differs in 2 bits at most, or
* one word is equal, or
* both words differ in 2 bits at most,

and each case has its keys, made of the codewords near a word.  Fingerprints
with a common key are compared bit by bit.  Each is there once, however many
documents share it, and what a key gathers is passed on as one tree of
links, not as all its pairs.  Where a key gathers very many, they are told
apart once more: near fingerprints are equal in every fifth bit from one of
the first five on.

Null texts and texts without a word have the fingerprint 0 and are linked
like any other; texts shorter than a shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillflow.llm.components import components
from tillflow.llm.tables import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the (23, 12) Golay code
CHUNK = 1 << 16
SMALL_GROUP = 32
MANY = 2048


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case."""
    found = text.encode().lower().split()
    if not found:
        return 0
    joined, length = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(length + 1) - 1
    starts = (ends - length)[: max(1, len(found) - words + 1)]
    ends = ends[min(words, len(found)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        cuts = map(slice, starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprints of a text column, as signed 64-bit integers."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text.as_py() or "", words) for text in texts], np.uint64).view(np.int64))

    return of(text)


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of every message; near error patterns of every syndrome and how many."""
    checks = np.zeros(4096, np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        checks[message] = rest
    patterns, n = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            syndrome = (error & 2047) ^ checks[error >> 11]
            patterns[syndrome, n[syndrome]] = error
            n[syndrome] += 1
    return checks, patterns, n


def near_codewords(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The messages of up to 6 codewords within 4 bits of 23-bit words, and which are filled."""
    checks, patterns, n = _golay()
    syndrome = (word & 2047) ^ checks[word >> 11]
    return (word[:, None] ^ patterns[syndrome]) >> 11, np.arange(6) < n[syndrome][:, None]


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that prints that differ in up to 4 bits share one: (row, key)."""
    prints = prints.view(np.uint64)
    left, right, rest = (
        (prints >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64) for shift, bits in ((0, 23), (23, 23), (46, 18))
    )
    (a, has_a), (b, has_b) = near_codewords(left), near_codewords(right)
    always = np.ones((len(prints), 1), bool)
    both = (a[:, :, None] << 12 | b[:, None, :]).reshape(-1, 36)
    kinds = [
        (rest[:, None] << 12 | a, has_a),
        (rest[:, None] << 12 | b, has_b),
        (both, (has_a[:, :, None] & has_b[:, None, :]).reshape(-1, 36)),
        (left[:, None], always),
        (right[:, None], always),
    ]
    keys = np.hstack([key | kind << 40 for kind, (key, _) in enumerate(kinds)])
    row, column = np.nonzero(np.hstack([has for _, has in kinds]))
    return row, keys[row, column]


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def trees(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each run of equal keys: (node, node)."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.r_[edges, len(keys)])
    root = np.arange(len(keys))
    small = np.repeat(size <= SMALL_GROUP, size)
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(SMALL_GROUP, size.max(initial=0))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:] & _near(prints[step:], prints[:-step]))
        first.append(at)
        second.append(at + step)
    a, b = np.concatenate(first), np.concatenate(second)
    while len(a):
        before = root.copy()
        np.minimum.at(root, b, root[a])
        np.minimum.at(root, a, root[b])
        if (before == root).all():
            break
    for start, n in zip(edges[size > SMALL_GROUP], size[size > SMALL_GROUP], strict=True):
        left = np.arange(start, start + n)
        while len(left):
            seed, front, left = left[0], left[:1], left[1:]
            while len(front) and len(left):
                hit = np.zeros(len(left), bool)
                for one in front:
                    rest = np.flatnonzero(~hit)
                    hit[rest] = _near(prints[left[rest]], prints[one])
                front, left = left[hit], left[~hit]
                root[front] = seed
    linked = root != np.arange(len(keys))
    return nodes[linked], nodes[root[linked]]


def split_common_keys(keyed: DataFrame, many: int = MANY) -> DataFrame:
    """Give rows (``key, print, node``) whose key gathers over ``many`` a finer key for each of ``MAX_BITS + 1`` parts of the print.

    Two prints that differ in up to ``MAX_BITS`` bits are equal in one of the parts, so they still meet.  A part's
    bits lie spread over the print, because those that made the common key tell nothing apart.
    """
    common = keyed.groupBy("key").count().where(F.col("count") > many).select("key", F.lit(True).alias("common"))
    if common.isEmpty():
        return keyed
    parts = np.array([sum(1 << bit for bit in range(i, 64, MAX_BITS + 1)) for i in range(MAX_BITS + 1)], np.uint64)
    part = lambda bits: F.col("print").bitwiseAND(F.lit(bits))
    finer = F.array(*(F.xxhash64("key", F.lit(i), part(bits)) for i, bits in enumerate(parts.view(np.int64).tolist())))
    keys = F.when(F.col("common"), finer).otherwise(F.array("key"))
    return keyed.join(common, "key", "left").select(F.explode(keys).alias("key"), "print", "node")


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between the nodes of distinct fingerprints (``node, print``)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (batch[name].to_numpy(zero_copy_only=False) for name in ("node", "print"))
            row, key = meeting_keys(value)
            yield pa.RecordBatch.from_pydict({"key": key, "print": value[row], "node": node[row]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def linked(part: list[np.ndarray]) -> pa.RecordBatch:
            pairs = np.unique(np.stack(trees(*part), 1), axis=0)
            return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

        for batch in batches:
            held.append([batch[name].to_numpy(zero_copy_only=False) for name in ("key", "print", "node")])
            rows += batch.num_rows
            if rows >= 200_000 and held[-1][0][-1] != held[0][0][0]:
                part = [np.concatenate(x) for x in zip(*held, strict=True)]
                whole = np.searchsorted(part[0], part[0][-1])  # the last key may go on
                yield linked([x[:whole] for x in part])
                held, rows = [[x[whole:] for x in part]], len(part[0]) - whole
        if held:
            yield linked([np.concatenate(x) for x in zip(*held, strict=True)])

    keyed = split_common_keys(prints.select("node", "print").mapInArrow(spread, "key long, print long, node long"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``doc_id, text``.

    The component is the smallest ``doc_id`` that links reach.
    """
    prints = materialize(docs.select("doc_id", fingerprints(F.col("text"), words).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    found = components(near_links(distinct.where("node IS NOT NULL")))
    named = distinct.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")
