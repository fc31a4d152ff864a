"""Phrases whose words occur together more often than their parts suggest.

All phrases up to ``longest`` words are counted per language, then the
frequent ones pass through two sorted streams.  In prefix order (by first
word, then the second, ...) a phrase follows its own beginnings, so one pass
finds the count of every left part and of every extension to the right.  In
suffix order (by last word, then the one before, ...) it follows its own
endings, which gives the right parts and the extensions to the left.  Neither
pass looks anything up in a hash table, and both keep every row.

A phrase that occurs ``least`` times has parts that occur at least as often,
so rarer phrases leave before the streams without changing any result.

Words are stretches without space and tab; phrases do not cross line ends or
``. , ; : ! ?``.  Null texts count as empty, null languages as ``und``.
Repeated rows are texts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillflow.llm.tables import materialize, text_chunks, text_or_empty

UNDETERMINED = "und"
CHUNK_BYTES = 4 << 20
SHARD_BYTES = 6 << 20
SHARES = 64
# Phrases end at line ends and at these marks; upper-case ASCII letters count as lower-case.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
PLAIN = bytes(ord("\n") if chr(i) in PIECE_ENDS else 32 if i == 9 else i for i in range(256)).lower()


def _numbered(letter: str, n: int) -> list[str]:
    return [f"{letter}{i}" for i in range(1, n + 1)]


def phrases_in(texts: pa.Array, langs: pa.Array, longest: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of some texts with their counts, as one list per length, language and shard.

    The shard follows from the words alone.  The empty phrase stands for
    every word of the language.  Phrases of one length are handed on before
    the next are formed, so only theirs are in memory.
    """
    langs = langs.dictionary_encode()
    code, words, piece, lang = _coded_words(texts, langs)
    mixed = np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
    at, phrase = np.arange(len(code), dtype=np.int32), lang.astype(np.int64)
    for size in range(longest + 1):
        if size:
            # Phrases one word longer: those whose next word is in the same piece.
            stays = at + size - 1 < len(code)
            at, phrase = at[stays], phrase[stays]
            stays = piece[at] == piece[at + size - 1]
            at, phrase = at[stays], phrase[stays]
            phrase = phrase * len(words) + code[at + size - 1]
        _, first, phrase, count = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        shard = np.zeros(len(first), np.uint64)
        for i in range(size):
            shard = (shard ^ mixed[code[first + i]]) * np.uint64(0x9E3779B97F4A7C15)
        shard = ((shard >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
        list_of = shard * max(1, len(langs.dictionary)) + lang[first]
        order = np.argsort(list_of, kind="stable")
        first, shard, count = first[order], shard[order], count[order]
        heads = np.flatnonzero(np.diff(list_of[order], prepend=-1))
        parts = [words.take(pa.array(code[first + i])) for i in range(size)] or [pa.array([b""] * len(first), "large_binary")]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", "large_binary"))
        ends = np.frombuffer(phrases.buffers()[1], np.int64)[: len(order) + 1]
        letters = phrases.buffers()[2] or pa.py_buffer(b"")
        lengths = np.diff(ends).astype(np.int32)
        spans = list(pairwise([*heads, len(order)]))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(shard[heads].astype(np.int32)),
            "lang": langs.dictionary.take(pa.array(lang[first[heads]])),
            "size": pa.array(np.full(len(heads), size, np.int32)),
            "letters": pa.array([letters[ends[i] : ends[j]].to_pybytes() for i, j in spans], "binary"),
            "lengths": pa.array([lengths[i:j].tobytes() for i, j in spans], "binary"),
            "counts": pa.array([count[i:j].tobytes() for i, j in spans], "binary"),
        })


def _coded_words(texts: pa.Array, langs: pa.DictionaryArray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Every word of the texts as a number, the words by number, and each one's piece and language."""
    joined = b"\n".join([*texts.cast("binary").to_pylist(), b""])
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    data = np.frombuffer(joined.translate(PLAIN), np.uint8)
    inside = (data != ord(" ")) & (data != ord("\n"))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    piece = np.cumsum(data == ord("\n"), dtype=np.int32)[starts]
    lang = langs.indices.to_numpy()[np.searchsorted(ends, starts, "right")]
    return words.indices.to_numpy(), words.dictionary, piece, lang


def merged(shard: pa.Table, least: int) -> pa.Table:
    """Total counts of a shard's frequent phrases, from the lists of all texts.

    Phrases of one language and length are added up at a time, in one thread:
    each of Arrow's threads would keep a table of all phrases it meets.
    """
    counted = pa.schema([("lang", "string"), ("phrase", "string"), ("f", "int64")])
    totals = [counted.empty_table()]
    kinds = shard.group_by(["lang", "size"], use_threads=False).aggregate([])
    for kind in kinds.to_pylist():
        lists = shard.filter((pc.field("lang") == kind["lang"]) & (pc.field("size") == kind["size"]))
        letters, lengths, counts = (b"".join(lists[name].to_pylist()) for name in ("letters", "lengths", "counts"))
        lengths = np.frombuffer(lengths, np.int32)
        ends = pa.py_buffer(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))
        phrases = pa.LargeStringArray.from_buffers(len(lengths), ends, pa.py_buffer(letters))
        rows = pa.table({"phrase": phrases, "f": np.frombuffer(counts, np.int64)})
        total = rows.group_by("phrase", use_threads=False).aggregate([("f", "sum")])
        total = total.filter((pc.field("f_sum") >= least) | (pc.field("phrase") == ""))
        lang = pa.array([kind["lang"]] * len(total), "string")
        totals.append(pa.table([lang, total["phrase"], total["f_sum"]], names=counted.names).cast(counted))
    return pa.concat_tables(totals)


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, f`` of all phrases that occur at least ``least`` times.

    Distinct phrases are dealt by their words to as many shards as the size
    of all texts asks for, so a common word does not weigh on one of them.
    The empty phrase holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, "text", CHUNK_BYTES):
            yield from phrases_in(part["text"], part["lang"], longest, shards)

    def merge(shard: pa.Table) -> pa.Table:
        return merged(shard, least)

    found = texts.mapInArrow(count, "shard int, lang string, size int, letters binary, lengths binary, counts binary")
    return found.groupBy("shard").applyInArrow(merge, "lang string, phrase string, f long")


def _along(stream: DataFrame, words: list[str], part: str, longer: str) -> DataFrame:
    """One pass in the order of ``words``.

    Adds for every k the count of the phrase made of the first k of ``words``
    (``<part>k``), and the count of the most frequent phrase with one more
    word after all of its own (``<longer>``).
    """
    stream = stream.repartitionByRange("lang", words[0]).sortWithinPartitions("lang", *words)
    most = F.lit(None).cast("long")
    for k in range(1, len(words)):
        group = Window.partitionBy("lang", *words[:k])
        stream = stream.withColumn(f"{part}{k}", F.first("f").over(group.orderBy(*words[k:])))
        if k > 1:
            extended = F.max(F.when(F.col("size") == k + 1, F.col("f"))).over(group)
            stream = stream.withColumn(f"{longer}{k}", extended)
            most = F.when(F.col("size") == k, F.col(f"{longer}{k}")).otherwise(most)
    return stream.withColumn(longer, most)


def _scores(longest: int) -> Column:
    """An array with ``score, k, l, r`` of every cut of a phrase."""
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = []
    for size in range(2, longest + 1):
        for k in range(1, size):
            l, r = f"left{k}", f"right{size - k}"
            # Decimals keep the squares exact where they pass 64 bits.
            share = F.call_function("div", exact("f") * exact("f") * F.lit(1_000_000).cast("decimal(7,0)"), exact(l) * exact(r))
            cut = F.struct(share.alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            cuts.append(F.when(F.col("size") == size, cut))
    return F.array_compact(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words per language.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts where it
    is cut, ``n`` all words of the language.  The score is a * a / (l * r)
    in millionths, rounded down; of all cuts the one with the lowest score
    counts.  A phrase is left out when a longer one that contains it has at
    least ``absorbed`` percent of its occurrences.
    """
    counts = materialize(phrase_counts(docs, longest, least), "phrase_counts")
    words, backwards = _numbered("w", longest), _numbered("b", longest)
    phrase = F.split("phrase", " ")
    stream = counts.where("phrase != ''").select(
        "lang", "phrase", "f", F.size(phrase).alias("size"),
        *(F.get(phrase, F.lit(i)).alias(w) for i, w in enumerate(words)),
        *(F.get(F.reverse(phrase), F.lit(i)).alias(b) for i, b in enumerate(backwards)),
    )
    stream = _along(_along(stream, words, "left", "after"), backwards, "right", "before")
    found = stream.where("size > 1").select(
        "lang", "phrase", F.col("f").alias("a"),
        F.array_min(_scores(longest)).alias("cut"), F.greatest("after", "before").alias("longer"),
    )
    found = found.where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    # A share of each language's phrases is ranked first, so no task meets all of them.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    # One row per language.
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
