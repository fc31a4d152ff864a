"""Removal of repeated passages of words with phrase automata.

Every word covered by a window of ``WORDS`` consecutive words that also
starts earlier in the corpus is removed; the first occurrence stays.
Windows never run from one document into the next, and all are judged on the
texts as given.

``passages`` brings together the places where equal windows can be.  In each
batch the windows that do recur are confirmed by counting, compiled into an
Aho-Corasick automaton over word numbers, and every piece of text streams
through it, which reports each occurrence.

Null and empty texts and texts of fewer words lose nothing.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillflow.llm.passages import repeated_windows, with_spans

WORDS = 20
GRAM = 4


def _hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _cut(text: str, places: list[tuple[int, int]]) -> list[bytes]:
    words = text.encode().split()
    return [b" ".join(words[start:stop]) for start, stop in places]


def equal_windows(pieces: list[bytes], windows: np.ndarray, length: int = WORDS) -> np.ndarray:
    """A number for each of the first ``windows`` starts of the pieces; equal windows share it."""
    numbers: dict[bytes, int] = {}
    texts = [tuple(numbers.setdefault(word, len(numbers)) for word in piece.split(b" ")) for piece in pieces]
    counts = Counter(text[at : at + length] for text, n in zip(texts, windows.tolist(), strict=True) for at in range(n))
    same = -np.arange(1, windows.sum() + 1)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for number, phrase in enumerate(phrase for phrase, n in counts.items() if n > 1):
        automaton.add_word(phrase, number)
    if not len(automaton):
        return same
    automaton.make_automaton()
    begin = 0
    for text, n in zip(texts, windows.tolist(), strict=True):
        for end, number in automaton.iter(text):
            same[begin + end - length + 1] = number
        begin += n
    return same


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and others) with ``repeated_spans`` of repeated words."""
    return with_spans(docs, lambda keyed: repeated_windows(keyed, WORDS, GRAM, _hashes, _cut, equal_windows))


def remaining(text: Column, spans: Column) -> Column:
    """The words of a text column that lie outside the spans, joined by single spaces, and how many there were."""

    @arrow_udf("struct<n_words: long, kept: string>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        counts, out = [], []
        for text, own in zip(texts, found, strict=True):
            words, parts, last = (text.as_py() or "").encode().split(), [], 0
            for span in own.as_py() or []:
                parts += words[last : span["start"]]
                last = span["stop"]
            counts.append(len(words))
            out.append(b" ".join(parts + words[last:]).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(out, pa.string())], names=["n_words", "kept"])

    return keep(text, spans)
