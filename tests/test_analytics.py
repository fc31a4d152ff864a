"""Analytics without reference SQL, checked against brute-force answers on hand-built rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from rows import docs, feed, obs, payload, sale, ts, user

from tillflow.plans import analytics, users, weather


def _sales(n, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        month = rng.randrange(1, 7)
        price = None if i % 97 == 0 else f"{rng.randrange(100, 50000) / 100:.2f}"
        quantity = None if i % 89 == 0 else rng.randrange(0, 10)
        date_text = "n/a" if i % 83 == 0 else f"2024-{month:02d}-{rng.randrange(1, 28):02d}"
        customer = None if i % 79 == 0 else rng.choice([1, 2, 3, 4, 7, 7, 7, 7])  # customer 7 buys most
        rows.append(sale(i, customer, rng.randrange(1, 6), quantity, price, date_text, "f.csv", i + 2, ts(1)))
    return rows


def test_approx_quantiles_are_values_within_one_percent_of_the_rank(spark):
    rows = _sales(3000)
    by_month = defaultdict(list)
    for r in rows:
        if r[3] is not None and r[4] is not None and r[5] != "n/a":
            by_month[r[5][:7]].append(float(r[3] * r[4]))
    got = analytics.approx_amount_quantiles_per_month(feed(spark, rows)).collect()
    assert {g.month.strftime("%Y-%m") for g in got} == set(by_month)
    for g in got:
        values = sorted(by_month[g.month.strftime("%Y-%m")])
        n = len(values)
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_customers_within_ten_percent(spark):
    rows = [sale(i, i % 700, 1, 1, "1.00", f"2024-0{1 + i % 3}-01", "f.csv", i + 2, ts(1)) for i in range(6000)]
    exact = defaultdict(set)
    for r in rows:
        exact[r[5][:7]].add(r[1])
    got = {g.month.strftime("%Y-%m"): g.customers for g in analytics.approx_distinct_customers_per_month(feed(spark, rows)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - len(exact[m])) <= 0.1 * len(exact[m]) for m in exact)


def test_heavy_hitters_are_the_products_with_one_percent_of_units(spark):
    rows = [sale(i, 1, 1 + (i % 150), 1, "1.00", "2024-01-01", "f.csv", i + 2, ts(1)) for i in range(3000)]
    rows += [sale(10_000 + i, 1, 999, 2, "1.00", "2024-01-01", "f.csv", 10_000 + i, ts(1)) for i in range(200)]
    got = dict(tuple(r) for r in analytics.approx_heavy_hitter_products(feed(spark, rows)).collect())
    units = defaultdict(int)
    for r in rows:
        units[r[2]] += r[3]
    total = sum(units.values())
    assert got == {p: u for p, u in units.items() if u >= 0.01 * total}


def test_regression_matches_a_direct_least_squares_fit(spark):
    rows = _sales(2000, seed=5)
    temps = {1: "280.0", 2: "285.5", 3: "291.25", 4: "300.0", 7: "276.4"}
    user_rows = [user(c, f"U{c}", lat=f"{c}.0000", lng="1.0000") for c in temps]
    replies = [(f"{c}.0000", "1.0000", 200, payload("Clear", temp=float(t)), datetime(2025, 1, 1)) for c, t in temps.items()]
    current = users.current_users(docs(spark, user_rows))
    snapshot = weather.weather_by_coordinate(obs(spark, replies))
    got = analytics.sales_temperature_regression(feed(spark, rows), current, snapshot).first()
    pts = [(float(temps[r[1]]), float(r[3] * float(r[4]))) for r in rows
           if r[1] is not None and r[3] is not None and r[4] is not None]
    n = len(pts)
    mx = sum(x for x, _ in pts) / n
    my = sum(y for _, y in pts) / n
    sxx = sum((x - mx) ** 2 for x, _ in pts)
    sxy = sum((x - mx) * (y - my) for x, y in pts)
    syy = sum((y - my) ** 2 for _, y in pts)
    assert got.n == n
    assert math.isclose(got.slope, sxy / sxx, rel_tol=1e-9)
    assert math.isclose(got.intercept, my - sxy / sxx * mx, rel_tol=1e-9)
    assert math.isclose(got.r2, sxy * sxy / (sxx * syy), rel_tol=1e-9)


@pytest.mark.parametrize(("temp", "n"), [(280.0, 5), (293.22, 7)])  # seven times 293.22 has a rounded mean
def test_regression_without_spread_gives_nulls(spark, temp, n):
    rows = [sale(i, 1, 1, 1, f"{i + 1}.00", "2024-01-01", "f.csv", i + 2, ts(1)) for i in range(n)]
    current = users.current_users(docs(spark, [user(1, "A")]))
    snapshot = weather.weather_by_coordinate(obs(spark, [("1.5000", "2.5000", 200, payload(temp=temp), datetime(2025, 1, 1))]))
    got = analytics.sales_temperature_regression(feed(spark, rows), current, snapshot).first()
    assert (got.n, got.slope, got.intercept, got.r2) == (n, None, None, None)
