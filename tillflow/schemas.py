"""Schemas of the landing inputs and the warehouse tables.

Every read binds an explicit schema, so a malformed file fails or yields
nulls instead of silently changing column types, and values bind by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)

# One row per CSV data line received in the landing zone.
SALES_FEED = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("order_date", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# The columns of a sales CSV file as written by the shops.
SALES_CSV = StructType(SALES_FEED.fields[:6])

GEO = StructType([StructField("lat", StringType()), StructField("lng", StringType())])

ADDRESS = StructType(
    [
        StructField("street", StringType()),
        StructField("suite", StringType()),
        StructField("city", StringType()),
        StructField("zipcode", StringType()),
        StructField("geo", GEO),
    ]
)

COMPANY = StructType(
    [
        StructField("name", StringType()),
        StructField("catchPhrase", StringType()),
        StructField("bs", StringType()),
    ]
)

# A user document of the user directory.
USER = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("address", ADDRESS),
        StructField("phone", StringType()),
        StructField("website", StringType()),
        StructField("company", COMPANY),
    ]
)

# A saved user document with the provenance of its response file.
USER_DOCS = StructType(
    USER.fields
    + [
        StructField("fetched_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
    ]
)

# One saved weather lookup for a request coordinate.
WEATHER_OBS = StructType(
    [
        StructField("lat", StringType()),
        StructField("lng", StringType()),
        StructField("status", LongType()),
        StructField("payload", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# The weather document returned by the weather service.  Temperatures are kelvin.
WEATHER = StructType(
    [
        StructField("coord", StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])),
        StructField(
            "weather",
            ArrayType(
                StructType(
                    [
                        StructField("id", LongType()),
                        StructField("main", StringType()),
                        StructField("description", StringType()),
                        StructField("icon", StringType()),
                    ]
                )
            ),
        ),
        StructField(
            "main",
            StructType(
                [
                    StructField("temp", DoubleType()),
                    StructField("feels_like", DoubleType()),
                    StructField("temp_min", DoubleType()),
                    StructField("temp_max", DoubleType()),
                    StructField("pressure", LongType()),
                    StructField("humidity", LongType()),
                ]
            ),
        ),
        StructField("visibility", LongType()),
        StructField("wind", StructType([StructField("speed", DoubleType()), StructField("deg", LongType())])),
        StructField("clouds", StructType([StructField("all", LongType())])),
        StructField("dt", LongType()),
    ]
)


def _table(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in cols])


# The seven warehouse tables: schema, key column and write rule.
COMPANIES = _table(
    ("company_id", LongType()), ("name", StringType()), ("catch_phrase", StringType()), ("bs", StringType())
)
CUSTOMERS = _table(
    ("customer_id", LongType()),
    ("company_id", LongType()),
    ("name", StringType()),
    ("username", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("website", StringType()),
    ("street", StringType()),
    ("suite", StringType()),
    ("city", StringType()),
    ("zipcode", StringType()),
    ("geo_lat", DoubleType()),
    ("geo_lng", DoubleType()),
)
PRODUCTS = _table(("product_id", LongType()), ("price", MONEY))
ORDERS = _table(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", DateType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
)
WEATHER_RECORD = _table(
    ("weather_id", LongType()),
    ("customer_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("main_weather", StringType()),
    ("description", StringType()),
    ("temperature", DoubleType()),
    ("humidity", LongType()),
    ("weather_date", DateType()),
)
TOTAL_SALES = _table(("customer_id", LongType()), ("total_sales", DoubleType()))
AVG_QUANTITY = _table(("product_id", LongType()), ("average_quantity", DoubleType()))

WAREHOUSE_TABLES = {
    "Companies": (COMPANIES, "company_id", "append"),
    "Customers": (CUSTOMERS, "customer_id", "strict"),
    "Products": (PRODUCTS, "product_id", "strict"),
    "Orders": (ORDERS, "order_id", "ignore"),
    "WeatherRecord": (WEATHER_RECORD, "weather_id", "append"),
    "TotalSalesPerCustomer": (TOTAL_SALES, "customer_id", "upsert"),
    "AverageOrderQuantityPerProduct": (AVG_QUANTITY, "product_id", "upsert"),
}

# Stored warehouse tables as they arrive from an earlier load, by file name.
STORED_TABLES = {
    "wh_companies": ("Companies", COMPANIES),
    "wh_products": ("Products", PRODUCTS),
    "wh_product_avg_qty": ("AverageOrderQuantityPerProduct", AVG_QUANTITY),
    "wh_orders": ("Orders", ORDERS),
    "wh_customer_totals": ("TotalSalesPerCustomer", TOTAL_SALES),
}
