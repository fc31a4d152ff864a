"""Repeated windows of a corpus: what the passage-level duplicate removers share.

A text is a row of symbols (bytes or words).  Every window of ``length``
symbols that also starts earlier in the corpus is to be found: in a smaller
document, or earlier in the same one.

Each window is filed under its anchor, the ``gram`` symbols in it with the
smallest hash.  Equal windows have the same anchor, and neighbouring windows
mostly share theirs, so a stretch of windows travels as one small row.  A
stretch whose anchor occurs nowhere else is done.  Of stretches that are
equal as a whole the first stands for all; the others are repeated.  Only
first stretches whose anchor also lies in other surroundings need their text
compared, which ``settle`` does, a batch of anchors at a time.  An anchor
with more than ``MANY`` of them is too much for one batch.  Its windows go by
a 128-bit hash of their own text instead, and the first of each hash stays.

Repeated rows of one document count as one and get the same answer.  Rows
without an id are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillflow.llm.tables import materialize

CHUNK = 1 << 21
BATCH_ROWS = 200_000
BATCH_SYMBOLS = 1 << 18
FEW_ROWS = 1000
MANY = 4096
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SPANS = "array<struct<start: long, stop: long>>"


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring pieces to hashes of both."""
    mixed = (a ^ (a >> np.uint64(32))) * _A + b * _B
    return mixed ^ (mixed >> np.uint64(29))


def stretches(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Windows of hashed symbols by anchor: (anchor, digest, start, windows).

    ``digest`` stands for the text of the whole stretch; ``gram`` is a power of two.
    """
    n = len(symbols) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    level, size, grams = _join(symbols, symbols ^ _B), 1, None
    while True:
        if size == gram:
            grams = level
        if 2 * size > length:
            break
        level, size = _join(level[:-size], level[size:]), 2 * size
    value, place, width, reach = grams, np.arange(len(grams), dtype=np.int32), 1, length - gram + 1

    def least(step: int) -> tuple[np.ndarray, np.ndarray]:
        left = value[:-step] <= value[step:]
        return np.where(left, value[:-step], value[step:]), np.where(left, place[:-step], place[step:])

    while 2 * width <= reach:
        (value, place), width = least(width), 2 * width
    if reach > width:
        value, place = least(reach - width)
    start = np.flatnonzero(np.r_[True, place[1:n] != place[: n - 1]])
    windows = np.diff(np.r_[start, n])
    last = start + windows - 1
    window = lambda at: _join(level[at], level[at + length - size])
    digest = _join(_join(window(start), window(last)), (windows * length + place[start] - start).astype(np.uint64))
    return value[start], digest, start, windows


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names.split())


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int, weight: str | None = None, tear: bool = False) -> Iterator[pa.Table]:
    """Regroup batches sorted by their first column so that no value of it is torn apart.

    With ``tear``, a value that fills a table alone goes on in the next one.
    """
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += pa.compute.sum(batch[weight]).as_py() if weight else batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held)
            key = table[0].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), 0
            elif tear:
                yield table
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def repeated_windows(
    docs: DataFrame,
    length: int,
    gram: int,
    symbols: Callable[[str], np.ndarray],
    cut: Callable[[str, list[tuple[int, int]]], list[bytes]],
    settle: Callable[[list[bytes], np.ndarray], np.ndarray],
) -> DataFrame:
    """``doc_id, copy, spans`` of the symbols that repeated windows cover.

    ``symbols`` hashes a text's symbols; ``cut`` returns its symbols from
    one place to another as bytes; ``settle`` gives every window of a list
    of such pieces a number that equal windows share.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "copy", F.coalesce("text", F.lit("")).alias("text"))

    def combined(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """A batch in which all but the first of equal stretches are already known to be repeated."""
        anchor, digest, doc_id, copy, place = map(np.concatenate, zip(*held, strict=True))
        order = np.lexsort((place, copy, doc_id, digest, anchor))
        anchor, digest, doc_id, copy, place = (x[order] for x in (anchor, digest, doc_id, copy, place))
        same = np.r_[False, (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1])][: len(anchor)]
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        known = same & ((doc_id != doc_id[head]) | (copy != copy[head]) | (place != place[head]))
        return _batch("anchor digest doc_id copy place known", anchor, digest, doc_id, copy, place, known)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc_id, copy, text in zip(batch["doc_id"], batch["copy"], batch["text"], strict=True):
                hashes = symbols(text.as_py())
                for at in range(0, max(1, len(hashes) - length + 1), CHUNK):
                    anchor, digest, start, windows = stretches(hashes[at : at + CHUNK + length - 1], length, gram)
                    ids = np.full((2, len(start)), [[doc_id.as_py()], [copy.as_py()]], np.int64)
                    held.append((anchor.view(np.int64), digest.view(np.int64), *ids, (start + at) << 8 | windows))
                    size += len(start)
                if size > 200_000:
                    yield combined(held)
                    held, size = [], 0
            if held:
                yield combined(held)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the first of the stretches that equal the last one seen
        for table in whole_groups(batches, BATCH_ROWS, tear=True):
            n = table.num_rows
            table = pa.concat_tables([before, table]) if before else table
            anchor, digest, doc_id, copy, place, known = (x.to_numpy() for x in table.columns)
            group = np.r_[True, anchor[1:] != anchor[:-1]]
            first = group | np.r_[True, digest[1:] != digest[:-1]]
            head = np.flatnonzero(first)[np.cumsum(first) - 1]
            again = known | (doc_id != doc_id[head]) | (copy != copy[head]) | (place != place[head])
            kinds = np.add.reduceat(first.astype(np.int64), np.flatnonzero(group))[np.cumsum(group) - 1]
            torn = anchor[-1] == anchor[len(anchor) - n] and n >= BATCH_ROWS
            many = (kinds > MANY) | torn | (anchor == anchor[0] if before and not group[1] else False)
            keep = again | (first & ((kinds > 1) | many))
            keep[: len(keep) - n] = False
            before = table.slice(head[-1], 1)
            yield _batch("anchor doc_id copy place again many", *(x[keep] for x in (anchor, doc_id, copy, place, again, many)))

    def sifted(filed: DataFrame) -> DataFrame:
        # What is known to be repeated needs no other row, so it does not pile up where its anchor goes.
        target = F.when(F.col("known"), F.xxhash64("doc_id", "place")).otherwise(F.col("anchor"))
        ordered = filed.repartition(target).sortWithinPartitions("anchor", "digest", "doc_id", "copy", "place")
        return ordered.mapInArrow(sift, "anchor long, doc_id long, copy long, place long, again boolean, many boolean")

    stretch = "anchor long, digest long, doc_id long, copy long, place long, known boolean"
    found = materialize(sifted(docs.mapInArrow(file, stretch)), "stretches")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window as a stretch of its own, filed under the hash of its text."""
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                places, text = batch["own"][row].values.field("place").to_numpy(), batch["text"][row].as_py()
                for at in range(0, len(places), MANY):
                    place = places[at : at + MANY]
                    windows = place & 255
                    start = np.repeat((place >> 8) - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                    hashes = map(xxhash.xxh3_128_digest, cut(text, list(zip(start.tolist(), (start + length).tolist(), strict=True))))
                    anchor, digest = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
                    ids = np.full((2, len(start)), [[batch["doc_id"][row].as_py()], [batch["copy"][row].as_py()]], np.int64)
                    held.append((anchor, digest, *ids, start << 8 | 1))
                    size += len(start)
                    if size > 200_000:
                        yield combined(held)
                        held, size = [], 0
        if held:
            yield combined(held)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch["own"][row].values
                anchor, place = own.field("anchor").to_numpy(), own.field("place").to_numpy()
                start, windows = place >> 8, place & 255
                pieces = cut(batch["text"][row].as_py(), list(zip(start.tolist(), (start + windows + length - 1).tolist(), strict=True)))
                ids = np.full((2, len(place)), [[batch["doc_id"][row].as_py()], [batch["copy"][row].as_py()]], np.int64)
                columns = [pa.array(anchor), *map(pa.array, ids), pa.array(place), pa.array(windows + length), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "copy", "place", "size", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One batch of rows has several times the symbols that are best compared at once.
        few = (batch.slice(at, FEW_ROWS) for batch in batches for at in range(0, batch.num_rows, FEW_ROWS))
        for table in whole_groups(few, BATCH_SYMBOLS, "size"):
            doc_id, copy, place = (table[name].to_numpy() for name in ("doc_id", "copy", "place"))
            windows = place & 255
            same = settle(table["piece"].to_pylist(), windows)
            row = np.repeat(np.arange(len(place)), windows)
            start = (place >> 8)[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            order = np.lexsort((start, copy[row], doc_id[row], same))
            new = np.r_[True, same[order[1:]] != same[order[:-1]]]
            head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            other = (start[order] != start[head]) | (copy[row[order]] != copy[row[head]]) | (doc_id[row[order]] != doc_id[row[head]])
            again = np.sort(order[other])
            row, start = row[again], start[again]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]) if len(row) else row
            size = np.diff(np.r_[new, len(row)])
            yield _batch("doc_id copy place", doc_id[row[new]], copy[row[new]], start[new] << 8 | size)

    def unsettled(many: bool) -> DataFrame:
        own = found.where(~F.col("again") & (F.col("many") == many))
        return docs.join(own.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("anchor", "place")).alias("own")), ["doc_id", "copy"])

    pieces = unsettled(many=False).mapInArrow(
        fetch, "anchor long, doc_id long, copy long, place long, size long, piece binary"
    )
    settled = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, copy long, place long")

    @arrow_udf(SPANS)
    def covered(places: pa.Array) -> pa.Array:
        out = []
        for own in places:
            place = np.sort(own.values.to_numpy())
            start, stop = place >> 8, np.maximum.accumulate((place >> 8) + (place & 255) + length - 1)
            new = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]])
            ends = stop[np.r_[new[1:] - 1, len(stop) - 1]]
            out.append([{"start": a, "stop": b} for a, b in zip(start[new].tolist(), ends.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))

    repeated = found.where("again").select("doc_id", "copy", "place").union(settled)
    if not found.where("many AND NOT again").isEmpty():
        windows = sifted(unsettled(many=True).mapInArrow(single, stretch))
        repeated = repeated.union(windows.where("again").select("doc_id", "copy", "place"))
    return repeated.groupBy("doc_id", "copy").agg(F.collect_set("place").alias("places")).select(
        "doc_id", "copy", covered("places").alias("spans")
    )


def with_copy(docs: DataFrame) -> DataFrame:
    """Add ``copy``, which tells texts with the same ``doc_id`` apart; 0 where ids are unique."""
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return docs.withColumn("copy", F.lit(0).cast("long") if ids.isEmpty() else F.xxhash64("text"))


def with_spans(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows and columns of ``docs`` with ``repeated_spans``, null where nothing repeats."""
    keyed = with_copy(docs.select("doc_id", "text", F.struct("*").alias("row")))
    joined = keyed.join(find(keyed.select("doc_id", "text", "copy")), ["doc_id", "copy"], "left")
    return joined.select("row.*", F.col("spans").alias("repeated_spans"))


def covered_symbols(spans: Column) -> Column:
    """How many symbols the spans cover; 0 for null."""
    return F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span.stop - span.start), F.lit(0))
