"""Removal of long repeated strings with suffix arrays.

Every byte covered by a ``LENGTH``-byte string that also starts earlier in
the corpus is removed; the first occurrence stays.  Matches never run from
one document into the next, and all strings are judged on the texts as given.

``passages`` brings together, over the whole corpus, the places where equal
strings can be.  Each batch of them gets a suffix array by the difference
cover algorithm: suffixes at two of three positions are sorted by their
first three symbols, named by rank and, where names repeat, sorted again by
the names that follow; the remaining suffixes are sorted with the help of
those and merged in.  Suffixes that share their first ``LENGTH`` bytes are
then neighbours.

Null and empty texts and texts shorter than ``LENGTH`` bytes lose nothing.
A cut inside a character leaves its other bytes; as text they are dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillflow.llm.passages import repeated_windows, with_spans

LENGTH = 100
GRAM = 32
_BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0xA0761D6478BD642F)


def _packed(*columns: np.ndarray) -> np.ndarray:
    """Rows of small non-negative integers as one integer each, which sort like the rows."""
    key = columns[0]
    for column in columns[1:]:
        span = int(column.max()) + 1
        if int(key.max()) >= (1 << 62) // span:
            key = np.unique(key, return_inverse=True)[1]
        key = key * span + column
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of positive integers, in order."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # With n % 3 == 1 an empty suffix closes the first half of the names; it sorts first.
    empty = int(n % 3 == 1)
    ones, twos = np.arange(1, n + empty, 3), np.arange(2, n, 3)
    cover, half = np.concatenate([ones, twos]), len(ones)
    triples = _packed(s[cover], s[cover + 1], s[cover + 2])
    order = np.argsort(triples)
    triples = triples[order]
    names = np.cumsum(np.r_[True, triples[1:] != triples[:-1]])
    if names[-1] < len(cover):
        in_text = np.empty_like(names)
        in_text[order] = names
        order = suffix_array(in_text)
    cover = cover[order]
    rank = np.zeros(n + 3, np.int64)
    rank[cover] = np.arange(1, len(cover) + 1)
    size = len(cover) + 1
    ones, twos = cover[order < half][empty:], cover[order >= half]
    by_one = lambda at: s[at] * size + rank[at + 1]
    thirds = np.arange(0, n, 3)
    keys = by_one(thirds)
    order = np.argsort(keys)
    thirds, keys = thirds[order], keys[order]
    both = np.concatenate([twos, thirds])
    by_two = _packed(s[both], s[both + 1], rank[both + 2])
    place = np.arange(len(thirds)) + np.searchsorted(by_one(ones), keys)
    place += np.searchsorted(by_two[: len(twos)], by_two[len(twos) :])
    out = np.empty(n, np.int64)
    rest = np.ones(n, bool)
    rest[place] = False
    out[place], out[rest] = thirds, cover[empty:]
    return out


def equal_windows(pieces: list[bytes], windows: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number for each of the first ``windows`` starts of the pieces; equal strings share it."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0, *map(len, pieces)])[:-1]
    number = np.full(len(text), -1, np.int64)
    starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    number[starts] = np.arange(len(starts))
    order = suffix_array(text.astype(np.int64) + 1)
    order = order[number[order] >= 0]
    view = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 15):
        part = order[at - 1 : at + (1 << 15)]
        new[at : at + len(part) - 1] = (view[part[1:]] != view[part[:-1]]).any(1)
    same = np.empty(len(order), np.int64)
    same[number[order]] = np.cumsum(new)
    return same


def _cut(text: str, places: list[tuple[int, int]]) -> list[bytes]:
    data = text.encode()
    return [data[start:stop] for start, stop in places]


def repeated_strings(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and others) with ``repeated_spans`` of repeated bytes."""
    hashes = lambda text: _BYTES[np.frombuffer(text.encode(), np.uint8)]
    return with_spans(docs, lambda keyed: repeated_windows(keyed, LENGTH, GRAM, hashes, _cut, equal_windows))


def _outside(data: bytes, spans: list[dict] | None) -> bytes:
    parts, last = [], 0
    for span in spans or []:
        parts.append(data[last : span["start"]])
        last = span["stop"]
    return b"".join([*parts, data[last:]])


def remaining(text: Column, spans: Column) -> Column:
    """The bytes of a text column that lie outside the spans: binary; none for null."""

    @arrow_udf("binary")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts, found, strict=True)
        return pa.array([_outside((text.as_py() or "").encode(), own.as_py()) for text, own in rows], pa.binary())

    return keep(text, spans)


def remaining_text(text: Column, spans: Column) -> Column:
    """Like ``remaining``, as text: what is left of a character cut in two goes as well."""

    @arrow_udf("string")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts, found, strict=True)
        left = [_outside((text.as_py() or "").encode(), own.as_py()) for text, own in rows]
        return pa.array([data.decode(errors="ignore") for data in left], pa.string())

    return keep(text, spans)
