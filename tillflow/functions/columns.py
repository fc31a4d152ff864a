"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A decimal number written with a point, optionally signed, e.g. "-14.3990".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The only accepted date layout of sales lines: yyyy-MM-dd.
DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: ColumnOrName) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def sale_date(c: ColumnOrName) -> Column:
    """Order date text read strictly as ``yyyy-MM-dd`` after trimming.

    Null, empty, foreign layouts (``31/12/2023``, ``20230105``), signed years
    (``-2024-01-01``) and impossible dates (``2023-02-30``) give null instead
    of failing the job.
    """
    text = strip_space(c)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def amount(quantity: ColumnOrName = "quantity", price: ColumnOrName = "price") -> Column:
    """Sale amount ``quantity * price`` as an exact decimal; null if either is null."""
    return _col(quantity) * _col(price)


def money_to_double(c: ColumnOrName) -> Column:
    """Cast an exact money value to double, as the last step of a report."""
    return _col(c).cast("double")


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def month_index(c: ColumnOrName) -> Column:
    """Months since year 0 of a date, so that calendar months subtract as integers."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def utc_date(c: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))


def decimal_text_to_double(c: ColumnOrName) -> Column:
    """Coordinate text read as a number after trimming; null when it is not one.

    ``'-14.3990'`` gives -14.399; ``'n/a'``, ``'12,5012'`` and ``''`` give null.
    """
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
