"""Laws that tie the jobs together, on the small test tables."""

from __future__ import annotations

import math

from tillflow import jobs


def test_monthly_totals_and_customer_totals_add_up(spark, data_root):
    folder = str(data_root / "sf0.001")
    trend = sum(r.sales_amount for r in jobs.monthly_sales_trend(spark, folder).collect())
    dated = jobs.sales_ingest(spark, folder)
    dated_sum = sum(float(r.quantity * r.price) for r in dated.collect() if r.quantity is not None and r.price is not None)
    assert math.isclose(trend, dated_sum, rel_tol=1e-9)
    cumulative = jobs.cumulative_revenue_by_month(spark, folder).orderBy("order_date").collect()
    assert math.isclose(cumulative[-1].cumulative_amount, trend, rel_tol=1e-9)
    kept = jobs.dedup_orders_first(spark, folder).collect()
    per_customer = sum(r.total_sales for r in jobs.total_sales_per_customer(spark, folder).collect())
    expected = sum(float(r.quantity * r.price) for r in kept
                   if r.customer_id is not None and r.quantity is not None and r.price is not None)
    assert math.isclose(per_customer, expected, rel_tol=1e-9)
    pareto = jobs.customer_revenue_pareto(spark, folder).orderBy("rank").collect()
    assert math.isclose(pareto[-1].cumulative_share, 1.0, rel_tol=1e-12)


def test_resolved_and_rejected_customers_split_the_buyers(spark, data_root):
    folder = str(data_root / "sf0.001")
    buyers = {r.customer_id for r in jobs.dim_customers(spark, folder).collect()}
    resolved = [r.customer_id for r in jobs.resolve_company_id(spark, folder).collect()]
    rejected = [r.customer_id for r in jobs.customers_without_company(spark, folder).collect()]
    assert len(resolved) == len(set(resolved))
    assert set(resolved).isdisjoint(rejected) and set(resolved) | set(rejected) == buyers


def test_row_counts_and_ingest_split(spark, data_root):
    folder = str(data_root / "sf0.001")
    distinct_orders = jobs.dedup_orders_first(spark, folder).count()
    assert jobs.enrich_sales(spark, folder).count() == distinct_orders
    summary = {r.metric: r.value for r in jobs.sales_quality_summary(spark, folder).collect()}
    assert summary["distinct_order_ids"] == distinct_orders
    clean = jobs.sales_ingest(spark, folder).count()
    bad = sum(1 for r in jobs.dedup_orders_first(spark, folder).collect()
              if r.order_date is None or not _is_date(r.order_date.strip()))
    assert clean + bad == distinct_orders
    new = sum(r.new_customers for r in jobs.monthly_new_customers(spark, folder).collect())
    dated_customers = {r.customer_id for r in jobs.sales_ingest(spark, folder).collect() if r.customer_id is not None}
    assert new == len(dated_customers)


def _is_date(text: str) -> bool:
    from datetime import date

    try:
        y, m, d = text.split("-")
        if len(y) != 4 or len(m) != 2 or len(d) != 2:
            return False
        date(int(y), int(m), int(d))
        return True
    except ValueError:
        return False
