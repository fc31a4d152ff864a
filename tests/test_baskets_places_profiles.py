"""Baskets, price outliers, nearest places and changed profiles on hand-worked rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from rows import feed, payload, sale, ts

from tillflow.plans import baskets, nearest, users


def _bought(spark, pairs):
    return feed(spark, [sale(i, c, p, 1, "1.00", "2024-01-05", "a.csv", i, ts(5)) for i, (c, p) in enumerate(pairs, 2)])


def test_rules_count_customers_and_a_huge_basket_adds_no_rare_pairs(spark):
    # 40 customers: 1 and 2 are bought together by two of them, twice by one; one customer buys 500 more products.
    pairs = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (None, 1), (4, None), *((i, 3) for i in range(4, 41))]
    kept = _bought(spark, pairs + [(4, 1000 + i) for i in range(500)])
    got = {(r.product_id, r.other_product_id): tuple(r)[2:] for r in baskets.product_association_rules(kept).collect()}
    assert set(got) == {(1, 2), (2, 1)}
    assert got[1, 2] == pytest.approx((2, 2 / 40, 2 / 3, (2 / 3) / (2 / 40)))
    assert got[2, 1] == pytest.approx((2, 2 / 40, 1.0, 1 / (3 / 40)))
    assert baskets.product_association_rules(kept.limit(0)).count() == 0


def test_an_outlier_is_above_ten_times_the_lower_median(spark):
    prices = {1: ["2.00", "2.00", "3.00", "20.00", "20.01", None], 2: ["9999.00"], 3: ["0.00", "0.00", "5.00"], 4: ["1.00", "50.00"]}
    rows = [(p, price) for p, own in prices.items() for price in own] + [(None, "1.00")]
    kept = feed(spark, [sale(i, 1, p, 1, price, "n/a", "a.csv", i, ts(5)) for i, (p, price) in enumerate(rows)])
    got = sorted((r.product_id, str(r.price), str(r.usual_price)) for r in baskets.price_outlier_sales(kept).collect())
    assert got == [(4, "50.00", "1.00")]
    # Without one of the middle prices the usual one is 2.00, and exactly ten times that is no outlier.
    got = baskets.price_outlier_sales(kept.where("product_id = 1 AND NOT price <=> 3.00")).collect()
    assert [(str(r.price), str(r.usual_price)) for r in got] == [("20.01", "2.00")]


def _distance(a, b):
    a, b = np.radians(a), np.radians(b)
    part = math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def test_nearest_places_cross_the_180th_meridian_and_the_poles(spark):
    rng = np.random.default_rng(5)
    places = [("10.0", "-179.5"), ("10.0", "170.0"), ("89.0", "0"), ("-45", "20"), ("-45.0", "20"), ("n/a", "1"), ("95", "1")]
    places += [(f"{a:.2f}", f"{o:.2f}") for a, o in zip(rng.uniform(30, 40, 200), rng.uniform(0, 10, 200))]
    points = [("10", "179.9"), ("89.5", "180"), ("-44", "20"), ("-80", "-100"), ("0", "0"), ("x", "0"), ("0", "181"), (None, "1")]
    points += [(f"{a:.2f}", f"{o:.2f}") for a, o in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    schema = "lat string, lng string"
    got = {r[:2]: r[2:] for r in map(tuple, nearest.nearest_places(spark.createDataFrame(points, schema), spark.createDataFrame(places, schema)).collect())}
    valid = [(p, tuple(map(float, p))) for p in places if p not in (("n/a", "1"), ("95", "1"))]
    asked = [p for p in points if p not in (("x", "0"), ("0", "181"), (None, "1"))]
    assert set(got) == set(asked)
    for p in asked:
        far, near = min((round(_distance(tuple(map(float, p)), value), 6), text) for text, value in valid)
        assert got[p][:2] == near and got[p][2] == pytest.approx(far, abs=1e-5), p
    assert got["10", "179.9"][:2] == ("10.0", "-179.5") and got["-44", "20"][:2] == ("-45", "20")
    empty = spark.createDataFrame([], schema)
    assert nearest.nearest_places(spark.createDataFrame(points, schema), empty).count() == 0
