"""Dense ids, global ranks, gap filling and top-k against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillflow.operators import  global_rank_and_running_sum


def test_global_rank_and_running_sum_match_a_sorted_scan(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(5)
    out = global_rank_and_running_sum(df, [F.col("v").desc(), F.col("k").asc()], "v", "rank", "run", partitions=6)
    got = sorted((r["rank"], r.k, r.run) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, expected = 0, []
    for i, (k, v) in enumerate(ordered, start=1):
        running += v
        expected.append((i, k, running))
    assert got == expected
