"""Normalized tables cut from kept sales and current user documents.

Customers, products, orders, companies and weather records, plus the
company-name resolution used when customers are loaded.  Buyers are
always reduced to distinct customer ids (or one row per customer) before
they meet user documents, so no sale row is shuffled for a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import sale_date
from tillflow.operators import dense_ids, keep_first
from tillflow.plans.sales import FILE_ORDER, KEPT_SALES_SQL, SALE_DATE_SQL
from tillflow.plans.users import CURRENT_USERS_SQL
from tillflow.plans.weather import PARSED_OBS_SQL

CUSTOMER_COLUMNS = [
    "customer_id",
    "name",
    "username",
    "email",
    "phone",
    "website",
    "street",
    "suite",
    "city",
    "zipcode",
    "geo_lat",
    "geo_lng",
    "company_name",
]


def buyer_ids(kept: DataFrame) -> DataFrame:
    """Distinct non-null customer ids of kept sales, as ``customer_id``."""
    return kept.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def dim_customers(kept: DataFrame, users: DataFrame) -> DataFrame:
    """The 13-column customer table: current documents of buying customers, flattened."""
    buyers = buyer_ids(kept).withColumnRenamed("customer_id", "id")
    return flat_customers(users.join(buyers, "id", "left_semi"))


def flat_customers(docs: DataFrame) -> DataFrame:
    """User documents as rows of the customer table."""
    a = F.col("address")
    return docs.select(
        F.col("id").alias("customer_id"),
        "name",
        "username",
        "email",
        "phone",
        "website",
        a.getField("street").alias("street"),
        a.getField("suite").alias("suite"),
        a.getField("city").alias("city"),
        a.getField("zipcode").alias("zipcode"),
        a.getField("geo").getField("lat").alias("geo_lat"),
        a.getField("geo").getField("lng").alias("geo_lng"),
        F.col("company.name").alias("company_name"),
    )


def dim_products(kept: DataFrame) -> DataFrame:
    """One price per product: the price of its first kept sale in file order.

    Products repeat across many sales (one may hold a large share), so
    each task keeps its own first sale per product before the shuffle.
    """
    priced = kept.where(F.col("product_id").isNotNull())
    first = keep_first(priced, "product_id", FILE_ORDER)
    return first.select("product_id", "price")


def fact_orders(kept: DataFrame) -> DataFrame:
    """One row per kept sale without its price; the date parsed (null when unreadable)."""
    return kept.select(
        "order_id", "customer_id", sale_date("order_date").alias("order_date"), "product_id", "quantity"
    )


def dim_companies(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct companies of buying customers, numbered by first appearance.

    ``first_seen`` is 1 for the company whose earliest kept sale comes
    first in file order, 2 for the next, and so on.  Each customer's first
    sale is a partial aggregate, so a heavy buyer adds one row per task.
    """
    first_sale = (
        kept.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct(*FILE_ORDER)).alias("first"))
    )
    companies = users.where(F.col("company.name").isNotNull()).select(
        F.col("id").alias("customer_id"),
        F.col("company.name").alias("name"),
        F.col("company.catchPhrase").alias("catch_phrase"),
        F.col("company.bs").alias("bs"),
    )
    return number_companies(first_sale.join(companies, "customer_id"))


def number_companies(buyers: DataFrame) -> DataFrame:
    """Distinct ``name, catch_phrase, bs`` of buyers, numbered by the earliest ``first`` sale."""
    per_company = (
        buyers.groupBy("name", "catch_phrase", "bs")
        .agg(F.min("first").alias("first"))
        .select("name", "catch_phrase", "bs", *[F.col("first").getField(c).alias(f"_{c}") for c in FILE_ORDER])
    )
    numbered = dense_ids(per_company, [f"_{c}" for c in FILE_ORDER], "first_seen")
    return numbered.select("name", "catch_phrase", "bs", "first_seen")


def known_buyers(enriched: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One row per customer of enriched sales that has a ``user_data`` document, with its ``first`` sale's position.

    With the ``profiles`` that enriched the sales, each document is read there
    once; without them a copy per sale has to be sorted.
    """
    known = enriched.where(F.col("user_data").isNotNull()).groupBy("customer_id")
    first = F.min(F.struct(*FILE_ORDER)).alias("first")
    if profiles is None:
        # All sales of a customer carry the same document.
        return known.agg(first, F.any_value("user_data").alias("user_data"))
    return known.agg(first).join(profiles.select("customer_id", "user_data"), "customer_id")


def customer_weather(users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``(customer_id, weather fields)`` for users whose coordinate has a snapshot."""
    return users.select(
        F.col("id").alias("customer_id"), F.col("address.geo.lat").alias("lat"), F.col("address.geo.lng").alias("lng")
    ).join(snapshot, ["lat", "lng"])


def weather_records(kept: DataFrame, users: DataFrame, snapshot: DataFrame, keep_position: bool = False) -> DataFrame:
    """One weather record per kept sale whose customer's coordinate has weather.

    Not de-duplicated: a customer with many sales gets one record per sale,
    stamped with the sale's date (the weather itself is a snapshot).  With
    ``keep_position`` the sale's ``order_id`` and file position are kept,
    for loads that number records in file order.
    """
    return weather_rows(kept.join(customer_weather(users, snapshot), "customer_id"), keep_position)


def weather_rows(sales: DataFrame, keep_position: bool = False) -> DataFrame:
    """Sales that carry the fields of their weather snapshot as rows of the weather table."""
    return sales.select(
        "customer_id",
        F.col("coord_lat").alias("latitude"),
        F.col("coord_lon").alias("longitude"),
        "main_weather",
        "description",
        "temperature",
        "humidity",
        sale_date("order_date").alias("weather_date"),
        *(["order_id", *FILE_ORDER] if keep_position else []),
    )


def company_id_by_name(companies: DataFrame) -> DataFrame:
    """One id per stored company name: the lowest; names compare exactly."""
    return companies.groupBy("name").agg(F.min("company_id").alias("company_id"))


def resolve_company_id(customers: DataFrame, companies: DataFrame) -> DataFrame:
    """``(customer_id, company_id)`` for customers whose company name is stored."""
    ids = company_id_by_name(companies).withColumnRenamed("name", "company_name")
    return customers.join(ids, "company_name").select("customer_id", "company_id")


def customers_without_company(customers: DataFrame, companies: DataFrame) -> DataFrame:
    """Customers whose company name is null or not stored: the rejects of a customer load."""
    names = companies.select(F.col("name").alias("company_name")).distinct()
    return customers.join(names, "company_name", "left_anti").select("customer_id", "company_name")


def catalogue_price_drift(products: DataFrame, stored: DataFrame) -> DataFrame:
    """First sale price against the stored catalogue price, per product in both."""
    return products.join(stored.withColumnRenamed("price", "stored_price"), "product_id").select(
        "product_id",
        "stored_price",
        F.col("price").alias("first_price"),
        (F.col("price") - F.col("stored_price")).cast("decimal(11,2)").alias("difference"),
    )


# Reference SQL (DuckDB) for the normalized tables.
_BUYERS_SQL = f"""WITH {KEPT_SALES_SQL}, {CURRENT_USERS_SQL}, buyers AS (
  SELECT * FROM current_users WHERE id IN (SELECT customer_id FROM kept WHERE customer_id IS NOT NULL)
)"""

_DIM_CUSTOMERS_BODY = """SELECT id AS customer_id, name, username, email, phone, website, address.street AS street,
       address.suite AS suite, address.city AS city, address.zipcode AS zipcode, address.geo.lat AS geo_lat,
       address.geo.lng AS geo_lng, company.name AS company_name FROM buyers"""

DIM_CUSTOMERS_SQL = f"""{_BUYERS_SQL}
{_DIM_CUSTOMERS_BODY}"""

DIM_PRODUCTS_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT product_id, price FROM kept WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, source_file, line_no) = 1"""

FACT_ORDERS_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT order_id, customer_id, {SALE_DATE_SQL} AS order_date, product_id, quantity FROM kept"""

DIM_COMPANIES_SQL = f"""{_BUYERS_SQL}, first_sale AS (
  SELECT customer_id, min((ingested_at, source_file, line_no)) AS first FROM kept
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), per_company AS (
  SELECT b.company.name AS name, b.company.catchPhrase AS catch_phrase, b.company.bs AS bs, min(f.first) AS first
  FROM buyers b JOIN first_sale f ON f.customer_id = b.id
  WHERE b.company.name IS NOT NULL GROUP BY ALL
)
SELECT name, catch_phrase, bs, row_number() OVER (ORDER BY first)::BIGINT AS first_seen FROM per_company"""

WEATHER_RECORDS_SQL = f"""WITH {KEPT_SALES_SQL}, {CURRENT_USERS_SQL}, {PARSED_OBS_SQL}
SELECT k.customer_id, s.coord_lat AS latitude, s.coord_lon AS longitude, s.main_weather, s.description,
       s.temperature, s.humidity, CAST(try_strptime(trim(k.order_date), '%Y-%m-%d') AS DATE) AS weather_date
FROM kept k JOIN current_users u ON u.id = k.customer_id
JOIN snapshot s ON s.lat = u.address.geo.lat AND s.lng = u.address.geo.lng"""

COMPANY_ID_BY_NAME_SQL = "SELECT name, min(company_id) AS company_id FROM wh_companies GROUP BY name"

RESOLVE_COMPANY_ID_SQL = f"""{_BUYERS_SQL}, customers AS ({_DIM_CUSTOMERS_BODY})
SELECT c.customer_id, min(w.company_id) AS company_id
FROM customers c JOIN wh_companies w ON w.name = c.company_name GROUP BY c.customer_id"""

CUSTOMERS_WITHOUT_COMPANY_SQL = f"""{_BUYERS_SQL}, customers AS ({_DIM_CUSTOMERS_BODY})
SELECT customer_id, company_name FROM customers c
WHERE company_name IS NULL OR NOT EXISTS (SELECT 1 FROM wh_companies w WHERE w.name = c.company_name)"""

CATALOGUE_PRICE_DRIFT_SQL = f"""WITH {KEPT_SALES_SQL}, first_price AS (
  SELECT product_id, price FROM kept WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, source_file, line_no) = 1
)
SELECT f.product_id, w.price AS stored_price, f.price AS first_price,
       CAST(f.price - w.price AS DECIMAL(11,2)) AS difference
FROM first_price f JOIN wh_products w USING (product_id)"""

NORMALIZE_TABLES_SQL = f"""SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'products', count(*)::BIGINT FROM ({DIM_PRODUCTS_SQL})
UNION ALL SELECT 'orders', count(*)::BIGINT FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'companies', count(*)::BIGINT FROM ({DIM_COMPANIES_SQL})
UNION ALL SELECT 'weather_records', count(*)::BIGINT FROM ({WEATHER_RECORDS_SQL})"""
