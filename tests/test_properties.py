"""Property tests: keep-first and the per-customer totals against plain Python."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rows import feed, sale, ts

from tillflow.plans import reports, sales

line = st.tuples(
    st.integers(1, 6),  # order id: few values, so ids repeat
    st.one_of(st.none(), st.integers(1, 3)),  # customer, sometimes null
    st.integers(0, 5),  # quantity
    st.integers(1, 999),  # price in cents
    st.integers(1, 4),  # arrival day
    st.sampled_from(["a.csv", "b.csv"]),
    st.integers(2, 5),  # line number
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25), st.sampled_from([1, 3, 7]))
def test_keep_first_and_totals_match_plain_python(spark, lines, partitions):
    # One landing line per (file, line number, arrival): copies share all values.
    by_position = {}
    for order_id, customer, quantity, cents, day, source, line_no in lines:
        by_position.setdefault((day, source, line_no), (order_id, customer, quantity, cents))
    rows = [
        sale(o, c, 1, q, f"{p / 100:.2f}", "2024-01-01", src, ln, ts(day))
        for (day, src, ln), (o, c, q, p) in by_position.items()
    ]
    rows += rows[: len(rows) // 2]  # some lines delivered twice
    first = {}
    for (day, src, ln), (o, c, q, p) in sorted(by_position.items()):
        first.setdefault(o, (c, q, p))
    kept = sales.dedup_orders_first(feed(spark, rows, partitions)).collect()
    assert {r.order_id: (r.customer_id, r.quantity, int(r.price * 100)) for r in kept} == first
    kept_df = sales.kept_sales(feed(spark, rows, partitions))
    totals = dict(tuple(r) for r in reports.total_sales_per_customer(kept_df).collect())
    expected = {}
    for c, q, p in first.values():
        if c is not None:
            expected[c] = expected.get(c, Decimal(0)) + q * Decimal(p) / 100
    assert totals == {c: float(v) for c, v in expected.items()}
