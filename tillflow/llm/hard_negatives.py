"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

An anchor's positives are the rows of its own label with the largest inner
products.  For each of them, the negatives are the best rows of other labels
whose score is at most the positive's and at least a given share of it.

Rows are sorted by label and length into buckets of bounded size.  A bucket
keeps, for every coordinate, the list of its directions sorted by that
coordinate.  A row can only reach a wanted score if its angle to the anchor
is small enough, and then each of its coordinates lies in a range around the
anchor's.  These ranges are cut out of the lists of the anchor's largest
coordinates, and only rows found in all of them get an exact score.  Buckets
whose longest row cannot reach the score are not visited at all.

Rows with a null id, label or vector, or with a null or non-finite component,
take no part.  Shorter vectors count as padded with zeros.  Repeated rows are
anchors and candidates of their own.  Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import materialize

BUCKET = 16_384
ANCHOR_BLOCK = 4_096
FOCUS = 4


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(lists), width), np.int64)
    for row, values in enumerate(lists.to_pylist()):
        rows[row, : len(values)] = values
    return rows


class Bucket:
    """Vectors with one sorted list of directions per coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.longest = length.max(initial=0.0)
        directions = vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.order, axis=0)

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The rows whose inner product with ``anchor`` can be ``least`` or more."""
        length = np.sqrt((anchor.astype(float) ** 2).sum())
        if least <= 0:
            return np.arange(len(self.vectors))
        if length * self.longest * (1 + 1e-9) < least:
            return np.zeros(0, np.int64)
        widest = np.arccos(min(1.0, least / (length * self.longest))) + 1e-6
        direction = anchor / length
        found = np.zeros(len(self.vectors), np.int8)
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        for axis in focus:
            angle = np.arccos(np.clip(direction[axis], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))
            start = np.searchsorted(self.sorted[:, axis], low - 1e-9, "left")
            stop = np.searchsorted(self.sorted[:, axis], high + 1e-9, "right")
            found[self.order[start:stop, axis]] += 1
        return np.flatnonzero(found == len(focus))


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _positives_in(anchors: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    bucket, ids, labels, own = Bucket(_matrix(rows["v"], width)), *(rows[c].to_numpy() for c in ("id", "label", "row"))
    found = []
    for anchor, row, label, least in zip(
        _matrix(anchors["v"], width), *(anchors[c].to_pylist() for c in ("row", "label", "least")), strict=True
    ):
        at = bucket.reaching(anchor, least)
        at = at[(labels[at] == label) & (own[at] != row)]
        scores = bucket.vectors[at] @ anchor
        best = _first(scores, ids[at], k)
        found += [(row, int(own[i]), int(ids[i]), int(s)) for i, s in zip(at[best], scores[best], strict=True)]
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "positive", "positive_id", "positive_score"])


def _negatives_in(anchors: pa.Table, rows: pa.Table, width: int, k: int, percent: int) -> pa.Table:
    bucket, ids, labels = Bucket(_matrix(rows["v"], width)), rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for anchor, row, label, least, positives in zip(
        _matrix(anchors["v"], width), *(anchors[c].to_pylist() for c in ("row", "label", "least", "positives")), strict=True
    ):
        at = bucket.reaching(anchor, least)
        at = at[labels[at] != label]
        scores = bucket.vectors[at] @ anchor
        for positive in positives:
            bar = positive["positive_score"]
            near = np.flatnonzero((100 * scores >= percent * bar) & (scores <= bar))
            best = near[_first(scores[near], ids[at[near]], k)]
            found += [(row, positive["positive"], int(ids[at[i]]), int(scores[i])) for i in best]
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "positive", "negative_id", "negative_score"])


def _search(rows: DataFrame, asked: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let each block of anchors meet the buckets it asks for."""
    at = ["bucket", "block"]
    # New names for the same columns, as both sides come from one table.
    wanted = rows.toDF(*(f"{c}_" for c in rows.columns)).toDF(*rows.columns)
    wanted = wanted.join(asked.select(at).distinct().toDF("bucket", "for"), "bucket").withColumnRenamed("for", "block")
    return asked.groupBy(at).cogroup(wanted.groupBy(at)).applyInArrow(find, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_: str, label: str, vector: str,
    positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector`` holds whole numbers, so scores are exact.  Each anchor has up
    to ``positives`` positives, and each of these up to ``negatives``
    negatives with at least ``percent`` percent of its score.  Positives
    without any negative have no row.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = vectors.select(
        F.col(id_).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).dropna(subset=["id", "label", "v"]).withColumn("length", length)
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("v")).alias("width")).first()
    width, buckets, blocks = size.width or 0, 1 + size.n // BUCKET, 1 + size.asking // ANCHOR_BLOCK
    rows = rows.repartitionByRange(buckets, "label", F.desc("length"), "id")
    rows = materialize(
        rows.withColumns({"bucket": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "buckets"
    )
    parts = materialize(rows.groupBy("bucket", "label").agg(F.max("length").alias("longest"), F.count("*").alias("n")), "parts")
    anchors = rows.where("asks").select("row", "id", "label", "v", "length", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))

    # A first look at the fullest bucket of the label shows which scores are worth looking for.
    fullest = parts.groupBy("label").agg(F.max_by("bucket", F.struct("n", -F.col("bucket"))).alias("bucket"))
    seen = "row long, positive long, positive_id long, positive_score long"
    positive = lambda asked, bucket: _positives_in(asked, bucket, width, positives)
    first = materialize(
        _search(rows, anchors.join(fullest, "label").withColumn("least", F.lit(0.0)), positive, seen), "first_positives"
    )
    nth = first.groupBy("row").agg(F.when(F.count("*") >= positives, F.min("positive_score")).alias("least"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")
    asked = anchors.join(nth, "row", "left").withColumn("least", F.coalesce("least", F.lit(0)).cast("double"))
    asked = asked.select("*", everywhere).join(parts, ["bucket", "label"]).where("length * longest * 1.000001 >= least")
    asked = asked.join(fullest, ["label", "bucket"], "left_anti")
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id", "positive")
    found = first.union(_search(rows, asked, positive, seen)).withColumn("nth", F.row_number().over(best))
    found = materialize(found.where(F.col("nth") <= positives).drop("nth"), "positives")

    share = percent / 100
    wanted = found.where("positive_score >= 0").groupBy("row").agg(
        F.collect_list(F.struct("positive", "positive_score")).alias("positives"),
        (F.min("positive_score") * share).alias("least"),
    )
    # Every bucket that has a row of another label.
    longest = parts.groupBy("bucket").agg(F.max("longest").alias("longest"))
    asked = anchors.join(wanted, "row").select("*", everywhere).join(longest, "bucket")
    asked = asked.where("length * longest * 1.000001 >= least")
    found_negatives = _search(
        rows, asked, lambda asked, bucket: _negatives_in(asked, bucket, width, negatives, percent),
        "row long, positive long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("row", "positive").orderBy(F.desc("negative_score"), "negative_id")
    found_negatives = found_negatives.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    names = anchors.select("row", F.col("id").alias("anchor_id"))
    return found_negatives.join(found, ["row", "positive"]).join(names, "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
