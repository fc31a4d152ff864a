"""Write rules of the versioned warehouse on small tables."""

from __future__ import annotations

import os

import pytest

from tillflow import jobs
from tillflow.plans import model, users


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_rerun_compares_no_folder_that_did_not_change(spark, data_root, monkeypatch):
    frame = type(spark.range(0))
    compare, compared = frame.exceptAll, []

    def watched(rows, other):
        compared.append((rows.columns[0], rows.count(), other.count()))
        return compare(rows, other)

    monkeypatch.setattr(frame, "exceptAll", watched)
    jobs.warehouse_rerun(spark, str(data_root / "sf0.001"))
    assert {first: (a, b) for first, a, b in compared if first in ("order_id", "weather_id")} == {"order_id": (0, 0), "weather_id": (0, 0)}
    assert all(a == b > 0 for _, a, b in compared[-2:])  # tables that are written anew are compared whole
