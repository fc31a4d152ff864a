"""Structured Streaming jobs over arriving landing sales files.

See :mod:`tillflow.streaming.sales_stream` for the engine and its consumers.
"""

from tillflow.streaming.sales_stream import (
    CustomerTotals,
    EnrichedSales,
    MonthlyTrend,
    SalesStream,
    WeatherLookup,
    landing_stream,
)

__all__ = [
    "CustomerTotals",
    "EnrichedSales",
    "MonthlyTrend",
    "SalesStream",
    "WeatherLookup",
    "landing_stream",
]
