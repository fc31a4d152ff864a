"""The demand forecast: worked rows, and its error on the test tables."""

from __future__ import annotations

from datetime import date

import pytest
from rows import feed, sale, ts

from tillflow import jobs
from tillflow.plans import outlook


def test_forecast_is_the_mean_of_earlier_months(spark):
    sold = [(1, 6, "2024-01-05"), (1, 3, "2024-03-09"), (1, 5, "2024-04-01"), (2, 1, "2024-04-02"), (3, None, "2024-02-02"), (3, 9, "n/a")]
    kept = feed(spark, [sale(i, 1, p, q, "1.00", day, "a.csv", i, ts(5)) for i, (p, q, day) in enumerate(sold)])
    got = {(r.product_id, r.month): (r.forecast_units, r.actual_units) for r in outlook.product_demand_forecast(kept, months=3).collect()}
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    assert got == {(1, april): (3.0, 5), (1, may): (pytest.approx(8 / 3), None), (3, april): (0.0, 0), (3, may): (0.0, None)}
    assert outlook.product_demand_forecast(kept.where("order_date = 'n/a'")).count() == 0


def test_forecast_beats_the_month_before(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = [r for r in jobs.product_demand_forecast(spark, folder).collect() if r.actual_units is not None]
    month = rows[0].month
    before = date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
    naive = {r.product_id: r.units for r in jobs.product_sales_by_month(spark, folder).where(f"month = '{before}'").collect()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error <= 0.95 * sum(abs(naive.get(r.product_id, 0) - r.actual_units) for r in rows)
