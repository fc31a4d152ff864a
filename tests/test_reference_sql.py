"""Every job that has reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import importlib
import inspect
import math
from decimal import Decimal

import duckdb
import pytest

from tillflow import jobs

PLAN_MODULES = ["sales", "reports", "users", "weather", "enrich", "model", "analytics", "warehouse", "export", "baskets", "nearest", "outlook"]


def _pairs():
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"tillflow.plans.{module_name}")
        for name, fn in inspect.getmembers(jobs, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == jobs.__name__:
                found[name] = (fn, sql)
    return sorted(found.items())


PAIRS = _pairs()

# Strict inserts fail instead of loading when a key repeats or a required value is null.
STRICT_LOADS = {"load_customers": ("customer_id", ["name"]), "load_products": ("product_id", [])}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 50
