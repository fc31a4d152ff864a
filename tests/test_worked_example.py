"""A five-sale example with hand-computed results for every report.

Names, streets and companies are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from rows import docs, feed, obs, payload, sale, ts, user

from tillflow.plans import analytics, model, reports, users, weather

SALES = [
    sale(101, 21, 301, 2, "12.50", "2023-11-04", "s.csv", 2, ts(1)),
    sale(102, 22, 302, 5, "8.20", "2024-01-17", "s.csv", 3, ts(1)),
    sale(103, 21, 303, 1, "100.00", "2024-02-02", "s.csv", 4, ts(1)),
    sale(104, 23, 301, 4, "12.00", "2024-01-30", "s.csv", 5, ts(1)),
    sale(105, 22, 303, 3, "95.10", "2023-11-21", "s.csv", 6, ts(1)),
]
USERS = [
    user(21, "Ada Ruiz", lat="10.2500", lng="20.5000", company=("Orchid Works", "Grow", "plants")),
    user(22, "Bo Lind", lat="-5.7500", lng="-60.1250", company=("Kestrel Ltd", "Fly", "birds")),
    user(23, "Cy Moss", lat="48.0000", lng="7.8500", company=("Basalt Co", "Stone", "rocks")),
]
REPLIES = [
    ("10.2500", "20.5000", 200, payload("Rain", temp=281.5, humidity=90, lat=10.25, lon=20.5), datetime(2025, 1, 1)),
    ("-5.7500", "-60.1250", 200, payload("Clear", temp=301.0, humidity=40, lat=-5.75, lon=-60.125), datetime(2025, 1, 1)),
    ("48.0000", "7.8500", 200, payload("Rain", temp=276.0, humidity=95, lat=48.0, lon=7.85), datetime(2025, 1, 1)),
]


@pytest.fixture()
def inputs(spark):
    kept = feed(spark, SALES)
    current = users.current_users(docs(spark, USERS))
    snapshot = weather.weather_by_coordinate(obs(spark, REPLIES))
    return kept, current, snapshot


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports(inputs):
    kept, current, snapshot = inputs
    assert _rows(reports.total_sales_per_customer(kept)) == [(21, 125.0), (22, 326.3), (23, 48.0)]
    assert _rows(reports.avg_quantity_per_product(kept)) == [(301, 3.0), (302, 5.0), (303, 2.0)]
    assert _rows(reports.monthly_sales_trend(kept)) == [
        (date(2023, 11, 1), 310.3), (date(2023, 12, 1), 0.0), (date(2024, 1, 1), 89.0), (date(2024, 2, 1), 100.0)
    ]
    by_weather = dict(_rows(analytics.avg_sales_per_weather(kept, current, snapshot)))
    assert by_weather == pytest.approx({"Clear": 163.15, "Rain": 173 / 3})
    assert _rows(reports.top_products(kept)) == [(301, 6)]
    assert _rows(reports.top_customers(kept)) == [(22, 326.3)]
