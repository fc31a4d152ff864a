"""Exact search for the largest inner products.

Vectors are met in blocks: every block of queries with every block of
candidates, both of bounded size, so no task holds more than two blocks.
Within a pair of blocks the candidates go by descending length.  Both sides
are rotated by the candidates' singular vectors, which puts most of each
product into the first few coordinates; the rest is bounded by the lengths
of the remainders (Cauchy-Schwarz).  Only candidates whose bound reaches
the query's current k-th score get their exact score, and once the lengths
alone cannot reach it the block is done.

Vectors that are null or hold null or non-finite components take no part.
Shorter vectors count as padded with zeros.  Repeated rows are candidates
and queries of their own.  Equal scores go to the smaller id.  Rows without
an id take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import materialize

BLOCK = 16_384
QUERY_BLOCK = 4_096
SLICE = 1_024


def usable(vector: Column) -> Column:
    """Whether every component is a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def integer_vectors(df: DataFrame, vector: str, scale: int = 64) -> DataFrame:
    """Turn every component x into floor(scale * x); drops rows that take no part."""
    return df.where(usable(F.col(vector))).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = np.zeros((len(lists), width))
    for row, values in enumerate(lists.to_pylist()):
        rows[row, : len(values)] = values
    return rows


def best_in_block(queries: np.ndarray, own: np.ndarray, block: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """The ``k`` largest products of each query with a block of candidates.

    ``own`` is the row number of each query, ``rows`` those of the
    candidates; a query does not meet its own row.  Returns the query
    index, the candidate id and the score of every hit.
    """
    length = np.linalg.norm(block, axis=1)
    order = np.argsort(-length, kind="stable")
    block, ids, rows, length = block[order], ids[order], rows[order], length[order]
    energy, turn = np.linalg.eigh(block.T @ block)
    turn, energy = turn[:, ::-1], np.cumsum(energy[::-1])
    head = 1 + int(np.searchsorted(energy, 0.8 * energy[-1])) if len(energy) else 0
    turned, asked = block @ turn, queries @ turn
    rest, asked_rest = np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(asked[:, head:], axis=1)
    asked_length = np.linalg.norm(queries, axis=1)
    slack = 1e-6 * (1 + length[:1].sum() * asked_length)  # rounding of the rotated products
    floor = np.full(len(queries), -np.inf)
    hits = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for at in range(0, len(block), SLICE):
        live = np.flatnonzero(asked_length * length[at] + slack >= floor)
        if not len(live):
            break
        part = slice(at, at + SLICE)
        bound = asked[live, :head] @ turned[part, :head].T + np.outer(asked_rest[live], rest[part])
        q, c = np.nonzero(bound + slack[live, None] >= floor[live, None])
        q, c = live[q], c + at
        other = own[q] != rows[c]
        q, c = q[other], c[other]
        score = np.concatenate(
            [np.einsum("ij,ij->i", queries[q[i : i + 100_000]], block[c[i : i + 100_000]]) for i in range(0, len(q), 100_000)]
            or [np.zeros(0)]
        )
        hits = [np.concatenate(x) for x in zip(hits, (q, ids[c], score), strict=True)]
        best = np.lexsort((hits[1], -hits[2], hits[0]))
        hits = [x[best] for x in hits]
        start = np.searchsorted(hits[0], np.arange(len(queries)))
        nth = np.arange(len(best)) - start[hits[0]]
        last = nth == k - 1
        floor[hits[0][last]] = hits[2][last]
        hits = [x[nth < k] for x in hits]
    return hits


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id_: str, vector: str) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Returns ``query_id, rank, <id_>, score``, with ``rank`` from 1.
    """
    rows = vectors.where(F.col(id_).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_).alias("id"), F.col(vector).alias("v"),
        is_query.alias("asks"),
    )
    rows = materialize(rows, "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q"), F.max(F.size("v")).alias("width")).first()
    width = size.width or 0
    blocks, query_blocks = -(-size.n // BLOCK) or 1, -(-size.q // QUERY_BLOCK) or 1
    mixed = F.xxhash64("row")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Columns of their own: Spark drops shared ones from one side when only rows are counted.
    own = [F.col(name).alias(name) for name in ("row", "id", "v")]
    candidates = rows.select(*own, F.pmod(mixed, F.lit(blocks)).cast("int").alias("block"),
                             every(query_blocks).alias("asked"))
    queries = rows.where("asks").select("row", "id", "v", every(blocks).alias("block"),
                                        F.pmod(mixed, F.lit(query_blocks)).cast("int").alias("asked"))

    def meet(asked: pa.Table, block: pa.Table) -> pa.Table:
        own, own_id = asked["row"].to_numpy(), asked["id"].to_numpy()
        q, ids, score = best_in_block(
            _matrix(asked["v"], width), own, _matrix(block["v"], width), block["id"].to_numpy(), block["row"].to_numpy(), k
        )
        return pa.table({"row": own[q], "query_id": own_id[q], "id": ids, "score": score.astype(np.int64)})

    found = (
        queries.groupBy("block", "asked")
        .cogroup(candidates.groupBy("block", "asked"))
        .applyInArrow(meet, "row long, query_id long, id long, score long")
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_), "score")
    )
