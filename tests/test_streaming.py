"""The landing stream on tiny landing folders built by the test."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime

from rows import docs, feed, obs, payload, sale, ts, user

from tillflow.plans import users, weather
from tillflow.streaming import CustomerTotals, MonthlyTrend, SalesStream, WeatherLookup, landing_stream


def _arrive(spark, landing, rows, stamp):
    """Drop one landing file into the folder with a given modification time."""
    before = set(glob.glob(f"{landing}/*.parquet"))
    feed(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    for path in set(glob.glob(f"{landing}/*.parquet")) - before:
        os.utime(path, (stamp, stamp))


def _run(spark, root, landing, consumers=()):
    job = SalesStream(spark, root, consumers)
    job.run(landing_stream(spark, landing)).awaitTermination()
    return job


FIRST = [
    sale(1, 7, 1, 2, "10.00", "2024-01-05", "a.csv", 2, ts(5)),
    sale(2, 8, 1, 1, "5.00", "2024-01-05", "a.csv", 3, ts(5)),
    sale(2, 9, 1, 9, "9.00", "2024-01-05", "a.csv", 4, ts(5)),
]
SECOND = [
    sale(1, 7, 1, 5, "99.00", "2024-02-01", "b.csv", 2, ts(9)),  # a later line for a stored order id
    sale(3, 7, 2, 1, "1.00", "bad date", "b.csv", 3, ts(9)),
    sale(4, 9, 2, 1, "3.00", "2024-03-20", "b.csv", 4, ts(9)),
]


def test_first_line_wins_across_batches_and_redelivered_files_are_skipped(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    _arrive(spark, landing, FIRST, 1_000_000_000)
    _run(spark, root, landing, [CustomerTotals()])
    _arrive(spark, landing, SECOND, 1_000_000_100)
    _arrive(spark, landing, FIRST, 1_000_000_200)  # file a.csv delivered again
    job = _run(spark, root, landing, [CustomerTotals()])  # restarts from the checkpoint
    clean = {r.order_id: (r.customer_id, r.source_file) for r in job.clean_sales().collect()}
    assert clean == {1: (7, "a.csv"), 2: (8, "a.csv"), 4: (9, "b.csv")}
    assert [r.order_id for r in job.quarantined().collect()] == [3]
    totals = dict(tuple(r) for r in CustomerTotals.result(job.store).collect())
    assert totals == {7: 21.0, 8: 5.0, 9: 3.0}


def test_first_lines_are_kept_on_disk_whatever_the_session_uses(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    _arrive(spark, f"{scratch}/landing", FIRST, 1_000_000_000)
    job = _run(spark, f"{scratch}/job", f"{scratch}/landing")
    assert spark.conf.get(setting) == before
    assert glob.glob(f"{job.checkpoint}/state/0/0/*.zip")  # as RocksDB stores them


def test_state_shares_one_cache_and_looks_each_key_up_once(spark, scratch):
    names = [f"spark.sql.streaming.stateStore.rocksdb.{name}" for name in ("boundedMemoryUsage", "trackTotalNumberOfRows")]
    before = {name: spark.conf.get(name, None) for name in names}
    used = []

    class Watched(SalesStream):
        def process(self, touched, batch_id):
            used.append([touched.sparkSession.conf.get(name, None) for name in names])
            super().process(touched, batch_id)

    _arrive(spark, f"{scratch}/landing", FIRST, 1_000_000_000)
    for name in names:
        spark.conf.unset(name)
    try:
        Watched(spark, f"{scratch}/job").run(landing_stream(spark, f"{scratch}/landing")).awaitTermination()
        left = [spark.conf.get(name, None) for name in names]
    finally:
        for name, value in before.items():
            if value is not None:
                spark.conf.set(name, value)
    assert used == [["true", "false"]]
    assert left == [None, None] or left == list(before.values())  # the session's own settings stay


def test_a_replayed_batch_changes_nothing(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    _arrive(spark, landing, FIRST, 1_000_000_000)
    job = _run(spark, root, landing)
    version = job.store.state()[0]
    job.process(feed(spark, SECOND), 0)  # batch 0 was already published
    assert job.store.state()[0] == version
    assert job.clean_sales().count() == 2


def test_monthly_trend_counts_late_lines_into_closed_months(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    early = [sale(1, 1, 1, 1, "10.00", "2024-01-10", "a.csv", 2, ts(10))]
    much_later = [sale(2, 1, 1, 1, "20.00", "2024-06-10", "b.csv", 2, datetime(2024, 6, 11))]
    late = [sale(3, 1, 1, 1, "5.00", "2024-01-20", "c.csv", 2, datetime(2024, 6, 12))]
    for i, rows in enumerate((early, much_later, late)):
        _arrive(spark, landing, rows, 1_000_000_000 + 100 * i)
    job = _run(spark, root, landing, [MonthlyTrend(delay_days=30)])
    got = {r.month: r for r in MonthlyTrend.result(job.store).collect()}
    jan = got[date(2024, 1, 1)]
    assert (jan.sales_amount, jan.on_time_amount, jan.late_amount, jan.late_lines, jan.closed) == (15.0, 10.0, 5.0, 1, True)
    assert got[date(2024, 6, 1)].closed is False


def test_compaction_keeps_rows_and_exactly_once(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    for i, rows in enumerate((FIRST, SECOND)):
        _arrive(spark, landing, rows, 1_000_000_000 + 100 * i)
    job = SalesStream(spark, root, [CustomerTotals()], compact_every=1)
    job.run(landing_stream(spark, landing)).awaitTermination()
    assert len(job.store.state()[1]["kept"]) == 1
    assert sorted(r.order_id for r in job.store.table("kept").collect()) == [1, 2, 3, 4]
    assert dict(tuple(r) for r in CustomerTotals.result(job.store).collect()) == {7: 21.0, 8: 5.0, 9: 3.0}


def test_a_line_that_goes_before_a_stored_one_takes_its_place(spark, scratch):
    # Both files arrive at one time, and the one that sorts second is processed first, before a restart.
    later = [sale(1, 7, 1, 1, "10.00", "2024-01-05", "b.csv", 2, ts(5)), sale(2, 8, 1, 1, "4.00", "2024-01-06", "b.csv", 3, ts(5))]
    earlier = [sale(1, 9, 1, 2, "10.00", "2024-02-05", "a.csv", 2, ts(5))]
    results = []
    for order in ((later, earlier), (earlier, later)):
        base = f"{scratch}/{len(results)}"
        stored = {}
        for i, rows in enumerate(order):
            _arrive(spark, f"{base}/landing", rows, 1_000_000_000 + 100 * i)
            job = _run(spark, f"{base}/job", f"{base}/landing", [CustomerTotals(), MonthlyTrend()])
            # Lines stored before stay where they are.
            folders = job.store.state()[1]
            assert all(folders[name][: len(paths)] == paths for name, paths in stored.items())
            stored = {name: folders[name] for name in ("kept", "sales", "quarantine", "files")}
        clean = sorted((r.order_id, r.source_file) for r in job.clean_sales().collect())
        totals = dict(tuple(r) for r in CustomerTotals.result(job.store).collect())
        months = {r.month: (r.sales_amount, r.sales) for r in MonthlyTrend.result(job.store).collect()}
        results.append((clean, totals, months))
    expected = {date(2024, 1, 1): (4.0, 1), date(2024, 2, 1): (20.0, 1)}
    assert results[0] == results[1] == ([(1, "a.csv"), (2, "b.csv")], {8: 4.0, 9: 20.0}, expected)


def test_former_buyers_need_no_weather_and_compaction_drops_withdrawn_lines(spark, scratch):
    directory = users.current_users(docs(spark, [user(7, "Ada", lat="1", lng="1"), user(9, "Cy", lat="2", lng="2")]))
    asked = []

    def look_up(coords):
        asked.extend((r.lat, r.lng) for r in coords.collect())
        found = [(lat, lng, 200, payload(), ts(1)) for lat, lng in asked[-1:]]
        return coords.join(weather.weather_by_coordinate(obs(spark, found)), ["lat", "lng"])

    lookup = WeatherLookup(directory, look_up)
    later = [sale(1, 7, 1, 1, "10.00", "2024-01-05", "b.csv", 2, ts(5))]
    earlier = [sale(1, 9, 1, 2, "10.00", "bad", "a.csv", 2, ts(5))]
    for i, rows in enumerate((later, earlier)):
        _arrive(spark, f"{scratch}/landing", rows, 1_000_000_000 + 100 * i)
        job = _run(spark, f"{scratch}/job", f"{scratch}/landing", [lookup])
    assert asked == [("1", "1"), ("2", "2")]
    assert [r.lat for r in lookup.result(job.store).collect()] == ["2"]
    before = [job.clean_sales().collect(), job.quarantined().collect()]
    assert [len(rows) for rows in before] == [0, 1]
    job.compact()
    assert [job.clean_sales().collect(), job.quarantined().collect()] == before
    assert job.store.table("sales").count() == 0 and job.store.table("withdrawn").count() == 0


def test_lines_are_stored_with_their_dates_and_read_without_a_join(spark, scratch):
    _arrive(spark, f"{scratch}/landing", FIRST + SECOND, 1_000_000_000)
    job = _run(spark, f"{scratch}/job", f"{scratch}/landing")
    (path,) = job.store.state()[1]["kept"]
    dates = {r.order_id: r.sale_date for r in spark.read.parquet(path).collect()}
    assert dates == {1: date(2024, 1, 5), 2: date(2024, 1, 5), 3: None, 4: date(2024, 3, 20)}
    assert "Join" not in job.clean_sales()._jdf.queryExecution().executedPlan().toString()


def test_batches_with_one_timestamp_keep_the_stored_lines(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    _arrive(spark, landing, FIRST, 1_000_000_000)
    _run(spark, root, landing)
    _arrive(spark, landing, SECOND, 1_000_000_100)
    job = SalesStream(spark, root)
    job._last_batch_time = datetime(2999, 1, 1)  # as if the batch before had this one's time or a later one
    job.run(landing_stream(spark, landing)).awaitTermination()
    assert sorted((r.order_id, r.source_file) for r in job.clean_sales().collect()) == [(1, "a.csv"), (2, "a.csv"), (4, "b.csv")]
