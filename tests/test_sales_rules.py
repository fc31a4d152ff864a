"""Kept sales, dates, money and the per-customer and per-month reports on hand-built rows."""

from __future__ import annotations

from datetime import date

from rows import feed, sale, ts

from tillflow.functions import sale_date
from tillflow.plans import analytics, reports, sales
from tillflow.tables import TableSet


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_line_in_file_order_wins_whatever_the_partitioning(spark):
    lines = [
        sale(1, 10, 100, 2, "5.00", "2024-01-01", "b.csv", 2, ts(2)),
        sale(1, 11, 101, 9, "9.00", "2024-01-01", "a.csv", 5, ts(2)),  # same arrival, earlier file name
        sale(1, 12, 102, 1, "1.00", "2024-01-01", "c.csv", 2, ts(1)),  # earliest arrival wins
        sale(2, 10, 100, 1, "3.00", "2024-01-03", "a.csv", 3, ts(2)),
        sale(2, 10, 100, 1, "3.00", "2024-01-03", "a.csv", 3, ts(2)),  # exact repeat of a line
        sale(2, 13, 100, 4, "4.00", "2024-01-03", "a.csv", 4, ts(2)),
    ]
    for partitions in (1, 3, 16):
        kept = sales.dedup_orders_first(feed(spark, lines, partitions))
        got = {r.order_id: (r.customer_id, r.source_file, r.line_no) for r in kept.collect()}
        assert got == {1: (12, "c.csv", 2), 2: (10, "a.csv", 3)}


def test_ingest_reads_each_date_once_and_keeps_it_for_both_tables(spark, scratch, monkeypatch):
    split, seen = sales._split, []
    monkeypatch.setattr(sales, "_split", lambda kept: seen.append((kept.is_cached, "sale_date" in kept.columns)) or split(kept))
    lines = [sale(i, 1, 1, 1, "1.00", t, "f.csv", i + 2, ts(1)) for i, t in enumerate(["\t2024-02-29\r\n", "2023-02-29", None])]
    sales.write_ingest(feed(spark, lines), f"{scratch}/clean", f"{scratch}/quarantine")
    assert seen == [(True, True)]
    assert [(r.order_id, r.order_date) for r in spark.read.parquet(f"{scratch}/clean").collect()] == [(0, date(2024, 2, 29))]
    left = spark.read.parquet(f"{scratch}/quarantine")
    assert left.columns == sales.QUARANTINE.fieldNames()
    assert {r.order_id: r.order_date for r in left.collect()} == {1: "2023-02-29", 2: None}


def test_dates_are_strict_and_trimmed(spark):
    texts = ["2023-02-28", " 2023-03-01", "2023-02-30", "31/12/2023", "20230105", "n/a", "", None, "2024-11-0"]
    lines = [sale(i, 1, 1, 1, "1.00", t, "f.csv", i + 2, ts(1)) for i, t in enumerate(texts)]
    clean, quarantine = sales.sales_ingest(feed(spark, lines))
    assert sorted(r.order_date for r in clean.collect()) == [date(2023, 2, 28), date(2023, 3, 1)]
    assert quarantine.count() == len(texts) - 2
    reasons = {r.order_date: r.reason for r in sales.sales_line_validation(feed(spark, lines)).collect()}
    assert reasons["2023-02-28"] is None and reasons["2023-02-30"] == "bad_date"


def test_validation_reports_the_first_failing_rule(spark):
    lines = [
        sale(1, None, None, 0, "1.00", "bad", "f.csv", 2, ts(1)),
        sale(2, None, None, 0, "1.00", "2024-01-01", "f.csv", 3, ts(1)),
        sale(3, 1, None, None, None, "2024-01-01", "f.csv", 4, ts(1)),
        sale(4, 1, 1, None, None, "2024-01-01", "f.csv", 5, ts(1)),
        sale(5, 1, 1, 1, None, "2024-01-01", "f.csv", 6, ts(1)),
        sale(6, 1, 1, 0, "99999.99", "2024-01-01", "f.csv", 7, ts(1)),
    ]
    got = {r.order_id: (r.valid, r.reason) for r in sales.sales_line_validation(feed(spark, lines)).collect()}
    assert got == {
        1: (False, "bad_date"),
        2: (False, "no_customer"),
        3: (False, "no_product"),
        4: (False, "no_quantity"),
        5: (False, "no_price"),
        6: (True, None),
    }


def test_money_is_exact_and_null_keys_form_no_group(spark):
    lines = [sale(i, 1, 1, 1, "0.10", "2024-01-01", "f.csv", i + 2, ts(1)) for i in range(10)]
    lines += [
        sale(20, 2, 1, None, "5.00", "2024-01-01", "f.csv", 30, ts(1)),
        sale(21, None, 1, 3, "5.00", "2024-01-01", "f.csv", 31, ts(1)),
    ]
    totals = dict(_rows(reports.total_sales_per_customer(feed(spark, lines))))
    assert totals == {1: 1.0, 2: 0.0}
    avg = dict(_rows(reports.avg_quantity_per_product(feed(spark, lines))))
    assert avg == {1: 13 / 11}


def test_trend_fills_inner_months_and_empty_input_gives_no_rows(spark):
    lines = [
        sale(1, 1, 1, 2, "10.00", "2024-01-15", "f.csv", 2, ts(1)),
        sale(2, 1, 1, 1, "5.50", "2024-04-02", "f.csv", 3, ts(1)),
        sale(3, 1, 1, 1, "7.00", "garbage", "f.csv", 4, ts(1)),
    ]
    trend = _rows(reports.monthly_sales_trend(feed(spark, lines)))
    assert trend == [(date(2024, 1, 1), 20.0), (date(2024, 2, 1), 0.0), (date(2024, 3, 1), 0.0), (date(2024, 4, 1), 5.5)]
    assert reports.monthly_sales_trend(feed(spark, [])).count() == 0
    growth = _rows(reports.month_over_month_growth(feed(spark, lines)))
    assert growth[1] == (date(2024, 2, 1), 0.0, 20.0, -1.0) and growth[2][3] is None


def test_top_sellers_break_ties_by_lowest_id_and_rank_by_their_own_measure(spark):
    lines = [
        sale(1, 5, 7, 10, "1.00", "2024-01-01", "f.csv", 2, ts(1)),  # many units, little money
        sale(2, 3, 9, 10, "1.00", "2024-01-01", "f.csv", 3, ts(1)),
        sale(3, 8, 4, 1, "50.00", "2024-01-01", "f.csv", 4, ts(1)),  # few units, most money
    ]
    f = feed(spark, lines)
    assert _rows(reports.top_products(f)) == [(7, 10)]
    assert _rows(reports.top_customers(f)) == [(8, 50.0)]
    assert _rows(reports.top_k_products(f, 2)) == [(1, 7, 10), (2, 9, 10)]


def test_cohorts_rolling_revenue_and_pareto(spark):
    lines = [
        sale(1, 1, 1, 1, "10.00", "2024-01-10", "f.csv", 2, ts(1)),
        sale(2, 1, 1, 1, "20.00", "2024-03-10", "f.csv", 3, ts(1)),
        sale(3, 1, 1, 1, "40.00", "2024-04-10", "f.csv", 4, ts(1)),
        sale(4, 2, 1, 1, "30.00", "2024-03-01", "f.csv", 5, ts(1)),
    ]
    f = feed(spark, lines)
    rolling = _rows(analytics.rolling_3_month_revenue_per_customer(f))
    assert rolling == [
        (1, date(2024, 1, 1), 10.0),
        (1, date(2024, 3, 1), 30.0),
        (1, date(2024, 4, 1), 60.0),
        (2, date(2024, 3, 1), 30.0),
    ]
    cohorts = _rows(analytics.cohort_retention(f))
    assert cohorts == [(date(2024, 1, 1), 0, 1), (date(2024, 1, 1), 2, 1), (date(2024, 1, 1), 3, 1), (date(2024, 3, 1), 0, 1)]
    pareto = _rows(analytics.customer_revenue_pareto(f))
    assert pareto == [(1, 1, 70.0, 0.7), (2, 2, 30.0, 1.0)]


def test_duplicates_and_redelivered_files(spark):
    lines = [
        sale(1, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 2, ts(1)),
        sale(1, 1, 1, 1, "1.00", "2024-01-01", "b.csv", 2, ts(2)),  # same contents, another line
        sale(1, None, 1, 1, "1.00", "2024-01-01", "c.csv", 2, ts(3)),  # another version
        sale(2, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 3, ts(1)),
        sale(2, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 3, ts(1)),  # the file came twice
    ]
    f = feed(spark, lines)
    dup = _rows(sales.conflicting_duplicate_orders(f))
    assert dup == [(1, 3, 2, "a.csv", 2)]
    assert _rows(sales.redelivered_files(f)) == [("a.csv", 2, 3)]
    summary = dict(_rows(sales.sales_quality_summary(f)))
    assert summary["rows"] == 5 and summary["distinct_lines"] == 4 and summary["repeated_order_ids"] == 1


def test_dates_need_four_two_and_two_digits(spark):
    texts = ["2024-01-05", " 2024-01-05", "-2024-01-01", "+12024-01-01", "2024-1-5", "2023-02-30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(sale_date("t").alias("d"))
    assert [str(r.d) for r in df.collect()] == ["2024-01-05", "2024-01-05"] + ["None"] * 5


def test_repairing_twice_adds_each_recovered_sale_once(spark, scratch):
    dates = [" 31/12/2023 ", "20240229", "20230229", "1/2/2024", "2024-01-01", None, "31/02/2023", "n/a"]
    rows = [sale(i, 1, 1, 1, "1.00", text, "a.csv", i, ts(5)) for i, text in enumerate(dates)]
    clean, quarantine = sales.sales_ingest(feed(spark, rows))
    store = TableSet(spark, f"{scratch}/tables", {"sales": sales.CLEAN_SALES, "quarantine": sales.QUARANTINE})
    store.publish(appended={"sales": store.stage("sales", clean), "quarantine": store.stage("quarantine", quarantine)})
    first = {r.order_id: r for r in sales.repair_quarantine(store).collect()}
    assert {i: str(r.order_date) for i, r in first.items() if r.repaired} == {0: "2023-12-31", 1: "2024-02-29"}
    assert {i: r.raw_date for i, r in first.items()} == {i: text for i, text in enumerate(dates) if i != 4}
    again = sales.repair_quarantine(store).collect()
    assert sorted(r.order_id for r in again) == [2, 3, 5, 6, 7] and not any(r.repaired for r in again)
    assert sorted(r.order_id for r in store.table("sales").collect()) == [0, 1, 4]
    assert {r.order_id: r.order_date for r in store.table("quarantine").collect()} == {i: dates[i] for i in (2, 3, 5, 6, 7)}
