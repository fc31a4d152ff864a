"""Best-fit packing of tokenized documents into training sequences.

Documents become token ids; only those longer than a sequence are cut.
Pieces are then placed by large-item matching: pieces above a third of the
capacity share a sequence two at most, each with the largest partner that
still fits, and smaller pieces go where the remaining gap fits best.

Only lengths matter for that, and there are no more different lengths than
tokens in a sequence.  So the plan is made from the histogram of lengths
(bounded by the capacity, whatever the corpus size) for whole groups of
equal pieces at once, and every piece finds its own place from its rank
among the pieces of its length.  No piece passes through the driver.

Null and empty texts become a single piece that holds the end token.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.tables import materialize

CAPACITY = 4096
CACHED_WORDS = 250_000

# Up to U+017F a text is its own NFC form and lower-cases letter by letter
# (U+0130 apart), and the letters are those listed in the second pattern.
_PLAIN = re.compile("[\x00-įı-ſ]*")
_WORDS = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
    "|[^\t-\r \x85\xa0a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ0-9\xb2\xb3\xb9\xbc-\xbe]+"
)


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that remembers the ids of words.

    The vocabulary splits a text into words first and encodes each by
    itself, so a word's ids can be kept and looked up.  New words are
    encoded together, with spaces between them, and told apart by the
    vocabulary's word-end tokens.  Texts with characters beyond Latin go
    through the library as a whole.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task is the unit of parallel work
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        suffix, vocabulary = self._tokenizer.model.end_of_word_suffix, self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def forget(self) -> None:
        """Free the words learned so far."""
        self._known.clear()

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(" ".join(words))
        ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        data = ids.tobytes()
        self._known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian unsigned 32-bit integers."""
        split = [_WORDS.findall(text.lower()) if _PLAIN.fullmatch(text) else None for text in texts]
        if len(self._known) > CACHED_WORDS:
            self.forget()
        known = self._known
        if new := [word for word in set().union(*filter(None, split)) if word not in known]:
            self._learn(new)
        return [
            self._ids(text).tobytes() if words is None else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, split, strict=True)
        ]


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY, keep_ids: bool = False, by: str | None = None
) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut documents longer than ``capacity``.

    Returns a stored table with a row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, with ``keep_ids`` the ids as
    little-endian 32-bit integers, and ``part`` and ``nth``, which number
    the pieces of one length within the task that made them.  ``by`` names a
    text column without nulls to keep, so that :func:`pack` can tell its values apart.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    if by:
        schema += f", `{by}` string"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, part = _tokenizer(definition.value), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                texts = batch["text"][at : at + 500].fill_null("").to_pylist()
                groups = [(value,) for value in batch[by][at : at + 500].to_pylist()] if by else [()] * len(texts)
                doc_ids = batch["doc_id"][at : at + 500].to_pylist()
                for doc_id, group, ids in zip(doc_ids, groups, tokenizer.encode(texts), strict=True):
                    tokens = ids + end
                    for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[group, length], *group, own))
                        seen[group, length] += 1
                columns = list(zip(*rows, strict=True))
                if not keep_ids:
                    columns.pop()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
                )
        tokenizer.forget()  # the worker process lives on

    if keep_ids:
        schema += ", ids binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, types = arrow.names, arrow.types
    return materialize(docs.select("doc_id", "text", *([by] if by else [])).mapInArrow(cut, schema), "token-pieces")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns rows ``(length, first, per_sequence, sequence, offset)``: the
    pieces of that length from the rank ``first`` on (up to the next row of
    the length) go, ``per_sequence`` at a time, to the sequences from
    ``sequence`` on, beginning at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, how many)
    gaps: list[int] = []
    sequences = 0

    def place(length: int, per: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], per, sequence, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not open_[gap]:
                insort(gaps, gap)
            open_[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [x for x in large[: bisect_left(large, capacity - length + 1)] if left[x] > (x == length)]
            partner = fits[-1] if fits else 0
            n = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
            place(length, 1, n, sequences, 0)
            if partner:
                place(partner, 1, n, sequences, length)
            leave(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-n // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = gaps[at]
            first, free = open_[gap].pop()
            if not open_[gap]:
                gaps.pop(at)
            per = min(gap // length, n)
            taken = min(free, n // per)
            place(length, per, per * taken, first, capacity - gap)
            leave(gap - per * length, first, taken)
            leave(gap, first + taken, free - taken)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY, by: str | None = None) -> DataFrame:
    """Give every row of ``token_pieces`` its ``sequence_id`` and ``offset``.

    With ``by``, the column kept there, no sequence mixes pieces of different
    values.  It should have few, such as languages (2000 at most).
    """
    keys = ["length", *([by] if by else [])]
    counts = pieces.groupBy("part", *keys).agg(F.count("*").alias("n"))
    histograms: dict[str | None, dict[int, int]] = defaultdict(dict)
    for row in counts.groupBy(*keys).agg(F.sum("n").alias("n")).collect():
        histograms[row[by] if by else None][row.length] = row.n
    rows, sequences = [], 0
    for group, histogram in enumerate(histograms.values()):
        for length, first, per, sequence, offset in plan_sequences(histogram, capacity):
            rows.append((group * (capacity + 1) + length, first, per, sequences + sequence, offset))
        sequences += sum(histogram.values())  # more than the group needs
    plan = np.array(sorted(rows) or np.zeros((0, 5)), np.int64)
    span = np.int64(1) << 40

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(kind: pa.Array, rank: pa.Array) -> pa.Array:
        kind, rank = kind.to_numpy(zero_copy_only=False).astype(np.int64), rank.to_numpy(zero_copy_only=False)
        row = np.searchsorted(plan[:, 0] * span + plan[:, 1], kind * span + rank, side="right") - 1
        _, first, per, sequence, offset = plan[row].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (rank - first) // per), pa.array(offset + (rank - first) % per * (kind % (capacity + 1)))],
            names=["sequence_id", "offset"],
        )

    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    kind = F.col("length")
    if by and histograms:
        number = F.create_map(*(F.lit(x) for pair in zip(histograms, range(len(histograms)), strict=True) for x in pair))
        kind = number[F.col(by)].cast("long") * (capacity + 1) + kind
    place = placed(kind, F.col("before") + F.col("nth"))
    return (
        pieces.join(starts, ["part", *keys])
        .withColumn("place", place)
        .select("*", "place.sequence_id", "place.offset")
        .drop("place", "before", "part", "nth")
    )
