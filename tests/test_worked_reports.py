"""Hand-computed results of the customer, product, place, calendar and weather reports.

The sales and users are those of the worked example, with two towns.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from rows import docs, feed, obs, sale, ts, user
from test_worked_example import REPLIES, SALES

from tillflow import schemas
from tillflow.plans import analytics, model, reports, sales, users, weather

USERS = [
    user(21, "Ada Ruiz", lat="10.2500", lng="20.5000", zipcode="12345-6789", company=("Orchid Works", "Grow", "plants")),
    user(22, "Bo Lind", lat="-5.7500", lng="-60.1250", zipcode=" 12345", company=("Kestrel Ltd", "Fly", "birds")),
    user(23, "Cy Moss", city="Oss", lat="48.0000", lng="7.8500", zipcode="90001", company=("Orchid Works", "Grow", "plants")),
]
NOV, JAN, FEB = date(2023, 11, 1), date(2024, 1, 1), date(2024, 2, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def kept(spark):
    return feed(spark, SALES)


@pytest.fixture()
def current(spark):
    return users.current_users(docs(spark, USERS))


def test_customer_reports(spark, kept):
    assert _rows(analytics.customer_order_summary(kept)) == [
        (21, date(2023, 11, 4), date(2024, 2, 2), 2, 2, 125.0),
        (22, date(2023, 11, 21), date(2024, 1, 17), 2, 2, 326.3),
        (23, date(2024, 1, 30), date(2024, 1, 30), 1, 1, 48.0),
    ]
    assert _rows(analytics.monthly_active_customers(kept)) == [(NOV, 2), (JAN, 2), (FEB, 1)]
    assert _rows(analytics.monthly_new_customers(kept)) == [(NOV, 2), (JAN, 1)]
    assert _rows(analytics.monthly_lapsed_customers(kept)) == [(JAN, 2), (FEB, 1)]
    assert _rows(analytics.unknown_customer_sales(kept, docs(spark, USERS[:2]))) == [(23, 1, 48.0)]


def test_product_reports(spark, kept):
    price = Decimal
    assert _rows(reports.revenue_per_product(kept)) == [(301, 2, 6, 73.0), (302, 1, 5, 41.0), (303, 2, 4, 385.3)]
    assert _rows(analytics.product_price_history(kept)) == [
        (301, price("12.50"), price("12.00"), price("12.00"), price("12.50"), 2),
        (302, price("8.20"), price("8.20"), price("8.20"), price("8.20"), 1),
        (303, price("100.00"), price("95.10"), price("95.10"), price("100.00"), 2),
    ]
    assert _rows(analytics.product_sales_by_month(kept)) == [
        (301, NOV, 1, 2, 25.0), (301, JAN, 1, 4, 48.0), (302, JAN, 1, 5, 41.0), (303, NOV, 1, 3, 285.3), (303, FEB, 1, 1, 100.0)
    ]
    stored = spark.createDataFrame([(301, price("10.00")), (999, price("1.00"))], schemas.PRODUCTS)
    drift = model.catalogue_price_drift(model.dim_products(kept), stored)
    assert _rows(drift) == [(301, price("10.00"), price("12.50"), price("2.50"))]


def test_place_reports(kept, current):
    assert _rows(analytics.sales_by_city(kept, current)) == [("Oss", 1, 1, 48.0), ("Vey", 2, 4, 451.3)]
    assert _rows(analytics.sales_by_zipcode(kept, current)) == [("12345", 2, 4, 451.3), ("90001", 1, 1, 48.0)]
    assert _rows(analytics.sales_by_company(kept, current)) == [("Kestrel Ltd", 1, 2, 326.3), ("Orchid Works", 2, 3, 173.0)]


def test_weather_reports(spark, kept, current):
    snapshot = weather.weather_by_coordinate(obs(spark, REPLIES))
    assert _rows(analytics.temperature_band_sales(kept, current, snapshot)) == [(275.0, 1, 48.0), (280.0, 2, 62.5), (300.0, 2, 163.15)]
    assert _rows(analytics.monthly_sales_by_weather(kept, current, snapshot)) == [
        (NOV, "Clear", 1, 285.3), (NOV, "Rain", 1, 25.0), (JAN, "Clear", 1, 41.0), (JAN, "Rain", 1, 48.0), (FEB, "Rain", 1, 100.0)
    ]
    built = weather.weather_snapshot_build(kept.where("customer_id != 23"), current, obs(spark, REPLIES))
    assert sorted((r.lat, r.main_weather) for r in built.collect()) == [("-5.7500", "Clear"), ("10.2500", "Rain")]


def test_ingest_reports(spark, kept):
    late = {r.order_id: (r.order_date, r.lag_days) for r in sales.late_arrivals(kept).collect()}
    assert late == {101: (date(2023, 11, 4), 58), 105: (date(2023, 11, 21), 41)}
    lines = feed(spark, [
        sale(1, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 2, ts(1)),
        sale(2, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 3, ts(1)),
        sale(2, 1, 1, 1, "1.00", "2024-01-01", "a.csv", 3, ts(1)),
        sale(1, 1, 1, 9, "1.00", "2024-01-01", "b.csv", 2, ts(2)),
        sale(3, 1, 1, 1, "1.00", "n/a", "b.csv", 3, ts(2)),
    ])
    found = analytics.landing_file_summary(lines, sales.kept_sales(lines)).drop("ingested_at")
    assert _rows(found) == [("a.csv", 2, 3, 2, 0, 0), ("b.csv", 2, 2, 1, 1, 1)]


def test_user_coordinates_and_company_ids(spark):
    places = docs(spark, [user(1, "A", lat=" 1.50", lng="east"), user(2, "B", lat=None, lng=None)])
    assert {r.id: (r.lat, r.lat_value, r.lng_value) for r in users.user_coordinates(places).collect()} == {
        1: (" 1.50", 1.5, None), 2: (None, None, None)
    }
    stored = spark.createDataFrame([(4, "Acme", None, None), (2, "Acme", "x", None), (3, "acme ", None, None)], schemas.COMPANIES)
    assert _rows(model.company_id_by_name(stored)) == [("Acme", 2), ("acme ", 3)]
