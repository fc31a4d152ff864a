"""The command-line runner."""

from __future__ import annotations

from tillflow.__main__ import job_names, main


def test_lists_the_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"total_sales_per_customer", "warehouse_load", "enrich_sales"} <= set(listed)


def test_runs_a_job_into_a_parquet_folder(spark, data_root, scratch):
    out = f"{scratch}/top"
    main(["top_k_customers", str(data_root / "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert all(a.sales_amount >= b.sales_amount for a, b in zip(rows, rows[1:]))
