"""Keep one row per key, chosen by an explicit order.

``dropDuplicates`` keeps an arbitrary row; these keep the first or last
row by a caller-given order, so the survivor never depends on how rows
happen to be partitioned or stored.

Two physical shapes are available.  By default (``reduce_locally``) each
task first keeps its own best row per key (a partial window group limit)
and only those rows cross the network, so a key that holds a large share
of all rows (a popular product, or a landing file delivered many times
over, whose copies all share their order ids) reaches its reducer as at
most one row per task.  With ``reduce_locally=False`` rows are shuffled
straight on the key and sorted only in the reducers, which saves the sort
before the shuffle when the keys are known to be unique or nearly so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def _keep(df: DataFrame, keys: list[str], order: Sequence[Column], reduce_locally: bool) -> DataFrame:
    if not reduce_locally:
        df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def keep_first(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], reduce_locally: bool = True
) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, nulls first)."""
    return _keep(df, _keys(keys), [F.col(c).asc_nulls_first() for c in order], reduce_locally)


def keep_last(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], reduce_locally: bool = True
) -> DataFrame:
    """One row per key: the last by ``order`` (a later row replaces an earlier one)."""
    return _keep(df, _keys(keys), [F.col(c).desc_nulls_last() for c in order], reduce_locally)
