"""Global rank and running sum over a large table without a single-task window.

``Window.orderBy`` with no partition key moves every row to one task.
Here rows are range-partitioned and sorted by the order, cut from their
lineage, and each partition is numbered and summed on its own; the row
counts and sums of all earlier partitions (a table with one row per
partition) are then added back through a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root

_LOW_BITS = 33


def global_rank_and_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank: str,
    running: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank`` (1..n by ``order``) and ``running`` (sum of ``value`` over ranks 1..rank).

    ``order`` must make rows unique, so ranks are reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__mid", _LOW_BITS))
        .checkpoint(eager=True)
    )
    in_part = Window.partitionBy("__part").orderBy("__mid")
    local = tagged.withColumn("__rank", F.row_number().over(in_part)).withColumn(
        "__sum", F.sum(value).over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = tagged.groupBy("__part").agg(F.count("*").alias("__n"), F.sum(value).alias("__total"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__n_before"),
        F.sum("__total").over(earlier).alias("__sum_before"),
    )
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(rank, (F.col("__n_before") + F.col("__rank")).cast("bigint"))
        .withColumn(running, F.coalesce(F.col("__sum_before"), zero) + F.col("__sum"))
        .drop("__mid", "__part", "__rank", "__sum", "__n_before", "__sum_before")
    )
