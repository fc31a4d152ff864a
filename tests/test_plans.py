"""Plan shapes that matter at scale, checked on every read-only job."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from tillflow import jobs

# Jobs that parse saved weather replies (the one Python step, over the
# lookup table) and jobs whose plans hold a window without a partition key
# (over a month series or over k ranked rows, never over sale rows).
WEATHER_JOBS = {
    "parse_weather_payload", "enrich_sales", "weather_records", "avg_sales_per_weather",
    "temperature_band_sales", "monthly_sales_by_weather", "sales_temperature_regression",
}
SERIES_JOBS = {
    "monthly_sales_trend", "cumulative_revenue_by_month", "month_over_month_growth",
    "top_k_products", "top_k_customers",
}
READ_ONLY = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name not in {"open_warehouse", "sales_ingest", "sales_line_validation", "user_directory_ingest",
                     "weather_snapshot_build", "customer_scd_history", "normalize_tables", "enriched_extract_csv",
                     "report_bundle", "report_files_export", "warehouse_load", "warehouse_rerun", "complete_sales_run",
                     "quarantine_repair", "nearest_weather_fill", "customer_rfm_scores",
                     "customer_revenue_pareto", "dim_companies", "approx_heavy_hitter_products",
                     "sales_temperature_regression"}
    and not name.startswith(("load_", "upsert_"))
)


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_python_only_on_weather_replies_and_no_global_window_over_sales(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    if name not in WEATHER_JOBS:
        assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    if name not in SERIES_JOBS:
        assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without a partition key"


def test_kept_sales_shuffle_once_on_order_id_and_scan_prunes_columns(spark, data_root):
    plan = _plan(jobs.total_sales_per_customer(spark, str(data_root / "sf0.001")), "formatted")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert re.search(r"hashpartitioning\(order_id", plan)
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "product_id" not in scan and "order_date" not in scan


def test_keep_first_reduces_each_key_before_its_shuffle(spark, data_root):
    plan = _plan(jobs.dedup_orders_first(spark, str(data_root / "sf0.001")))
    partial = plan.index("row_number(), 1, Partial")
    exchange = plan.index("Exchange hashpartitioning(order_id")
    assert exchange < partial  # the partial limit sits below (after, in text) the exchange


def test_a_file_delivered_many_times_collapses_to_one_line_per_order(spark):
    from rows import feed, sale, ts

    from tillflow.plans import sales

    copies = [sale(1, 7, 1, 1, "1.00", "2024-01-01", "hot.csv", 2, ts(1))] * 3000
    copies += [sale(2, 8, 1, 1, "1.00", "2024-01-01", "hot.csv", 3, ts(1))] * 3000
    kept = sales.dedup_orders_first(feed(spark, copies, partitions=12)).collect()
    assert sorted((r.order_id, r.line_no) for r in kept) == [(1, 2), (2, 3)]


def test_quality_summary_counts_lines_in_partitions_that_follow_the_feed(spark):
    from rows import feed, sale, ts

    from tillflow.plans import sales

    lines = [sale(i % 60, 7, 1, None, "1.00", "n/a", "a.csv", i % 60, ts(1)) for i in range(120)]
    for splits, partitions in ((1, 8), (12, 48)):
        found = sales.sales_quality_summary(feed(spark, lines, splits))
        assert re.search(rf"hashpartitioning\(source_file[^)]*, {partitions}\), REPARTITION", _plan(found))
        counts = dict(tuple(r) for r in found.collect())
        assert (counts["rows"], counts["distinct_lines"], counts["bad_order_date"]) == (120, 60, 120)


def test_order_ids_of_a_large_feed_are_sorted_only_after_their_shuffle(spark):
    from rows import feed, sale, ts

    from tillflow.plans import sales

    lines = [sale(i % 900, 7, 1, 1, "1.00", "2024-01-01", "a.csv", i, ts(1)) for i in range(1800)]
    kept = sales.kept_sales(feed(spark, lines, partitions=12))
    assert "Exchange hashpartitioning(order_id#" in _plan(kept) and ", 48), REPARTITION_BY_NUM" in _plan(kept)
    after_shuffle = _plan(kept).split("REPARTITION_BY_NUM")[1]
    assert "row_number()" not in after_shuffle and "Sort" not in after_shuffle
    assert sorted((r.order_id, r.line_no) for r in kept.collect()) == [(i, i) for i in range(900)]


def test_an_order_id_on_many_lines_is_reduced_before_its_shuffle(spark):
    from rows import feed, sale, ts

    from tillflow.plans import sales

    hot = [sale(5000, 7, 1, 1, "1.00", "2024-01-01", "hot.csv", i, ts(1)) for i in range(600)]
    rest = [sale(i % 900, 7, 1, 1, "1.00", "2024-01-01", "a.csv", i, ts(1)) for i in range(1800)]
    kept = sales.kept_sales(feed(spark, hot + rest, partitions=12))
    assert "row_number(), 1, Partial" in _plan(kept)
    assert sorted((r.order_id, r.line_no) for r in kept.collect()) == [*((i, i) for i in range(900)), (5000, 0)]
