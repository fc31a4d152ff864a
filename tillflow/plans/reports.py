"""The sales reports: customer totals, product averages, top sellers, trend.

Money is exact: amounts are ``quantity * price`` decimals, sums stay
decimal and become double only as the last step.  Null keys form no
group.  Every aggregate is a partial aggregate before the shuffle, so a
customer or product that owns a large share of all sales costs one
pre-aggregated row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import amount, money_to_double, month_start
from tillflow.operators import fill_months, running_total, top_k
from tillflow.plans.sales import KEPT_SALES_SQL, SALE_DATE_SQL, with_sale_date

def money_sum(c) -> F.Column:
    """Exact sum of amounts, nulls skipped, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,2)"))


def customer_revenue(sales: DataFrame) -> DataFrame:
    """``(customer_id, revenue)`` with the revenue still an exact decimal."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum(amount()).alias("revenue"))
    )


def total_sales_per_customer(sales: DataFrame) -> DataFrame:
    """Total sales amount per customer over kept sales, whatever their date."""
    return customer_revenue(sales).select("customer_id", money_to_double("revenue").alias("total_sales"))


def avg_quantity_per_product(sales: DataFrame) -> DataFrame:
    """Mean quantity per product; zeros count, nulls are skipped."""
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("quantity").cast("double").alias("average_quantity"))
    )


def product_units(sales: DataFrame) -> DataFrame:
    """``(product_id, quantity)``: units sold per product, 0 when all quantities are null."""
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    )


def top_products(sales: DataFrame, k: int = 1) -> DataFrame:
    """The best-selling products by units; ties go to the lowest product id."""
    return top_k(product_units(sales), "product_id", "quantity", k)


def top_customers(sales: DataFrame, k: int = 1) -> DataFrame:
    """The best customers by sales amount (never by units); ties go to the lowest id."""
    best = top_k(customer_revenue(sales), "customer_id", "revenue", k)
    return best.select("customer_id", money_to_double("revenue").alias("sales_amount"))


def top_k_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by units with their rank."""
    ranked = top_k(product_units(sales), "product_id", "quantity", k, rank="rank")
    return ranked.select(F.col("rank").cast("int"), "product_id", "quantity")


def top_k_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best customers by sales amount with their rank."""
    ranked = top_k(customer_revenue(sales), "customer_id", "revenue", k, rank="rank")
    return ranked.select(F.col("rank").cast("int"), "customer_id", money_to_double("revenue").alias("sales_amount"))


def revenue_per_product(sales: DataFrame) -> DataFrame:
    """Sales count, units and revenue per product."""
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_to_double(money_sum(amount())).alias("revenue"),
        )
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """``(order_date, sales_amount)`` per month that has dated sales, exact decimal."""
    dated = with_sale_date(sales).where(F.col("sale_date").isNotNull())
    return dated.groupBy(month_start("sale_date").alias("order_date")).agg(money_sum(amount()).alias("sales_amount"))


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Sales amount per calendar month, every month from the first to the last.

    Months inside the range without sales show 0.  The spine comes from the
    monthly aggregate itself, so nothing is collected to the driver.
    """
    filled = fill_months(monthly_revenue(sales), "order_date", "sales_amount")
    return filled.select("order_date", money_to_double("sales_amount").alias("sales_amount"))


def cumulative_revenue_by_month(sales: DataFrame) -> DataFrame:
    """The gap-free monthly trend with a running total."""
    filled = fill_months(monthly_revenue(sales), "order_date", "sales_amount")
    return running_total(filled, "order_date", "sales_amount", "cumulative_amount").select(
        "order_date",
        money_to_double("sales_amount").alias("sales_amount"),
        money_to_double("cumulative_amount").alias("cumulative_amount"),
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Relative change of each month's sales against the previous month of the gap-free trend."""
    from pyspark.sql import Window

    trend = monthly_sales_trend(sales)
    prev = F.lag("sales_amount").over(Window.orderBy("order_date"))
    with_prev = trend.withColumn("previous_amount", prev)
    growth = F.when(
        F.col("previous_amount").isNotNull() & (F.col("previous_amount") != 0),
        (F.col("sales_amount") - F.col("previous_amount")) / F.col("previous_amount"),
    )
    return with_prev.select("order_date", "sales_amount", "previous_amount", growth.alias("growth"))


# Reference SQL (DuckDB) for the reports above.
TOTAL_SALES_PER_CUSTOMER_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT customer_id, CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS total_sales
FROM kept WHERE customer_id IS NOT NULL GROUP BY customer_id"""

AVG_QUANTITY_PER_PRODUCT_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT product_id, CAST(avg(quantity) AS DOUBLE) AS average_quantity
FROM kept WHERE product_id IS NOT NULL GROUP BY product_id"""

_PRODUCT_UNITS_SQL = f"""WITH {KEPT_SALES_SQL}, units AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM kept WHERE product_id IS NOT NULL GROUP BY product_id
)"""

TOP_PRODUCTS_SQL = f"""{_PRODUCT_UNITS_SQL}
SELECT product_id, quantity FROM units ORDER BY quantity DESC, product_id LIMIT 1"""

TOP_K_PRODUCTS_SQL = f"""{_PRODUCT_UNITS_SQL}
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, product_id, quantity
FROM units ORDER BY rank LIMIT 10"""

_CUSTOMER_REVENUE_SQL = f"""WITH {KEPT_SALES_SQL}, revenue AS (
  SELECT customer_id, coalesce(sum(quantity * price), 0) AS revenue
  FROM kept WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

TOP_CUSTOMERS_SQL = f"""{_CUSTOMER_REVENUE_SQL}
SELECT customer_id, CAST(revenue AS DOUBLE) AS sales_amount FROM revenue ORDER BY revenue DESC, customer_id LIMIT 1"""

TOP_K_CUSTOMERS_SQL = f"""{_CUSTOMER_REVENUE_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(revenue AS DOUBLE) AS sales_amount
FROM revenue ORDER BY rank LIMIT 10"""

REVENUE_PER_PRODUCT_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT product_id, count(*)::BIGINT AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS revenue
FROM kept WHERE product_id IS NOT NULL GROUP BY product_id"""

_MONTHLY_TREND_SQL = f"""WITH {KEPT_SALES_SQL}, dated AS (
  SELECT *, {SALE_DATE_SQL} AS sale_date FROM kept
), monthly AS (
  SELECT date_trunc('month', sale_date)::DATE AS order_date, coalesce(sum(quantity * price), 0) AS amount
  FROM dated WHERE sale_date IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(m AS DATE) AS order_date
  FROM (SELECT min(order_date) lo, max(order_date) hi FROM monthly) b,
       LATERAL unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS t(m)
  WHERE b.lo IS NOT NULL
), trend AS (
  SELECT s.order_date, coalesce(m.amount, 0) AS amount FROM spine s LEFT JOIN monthly m USING (order_date)
)"""

MONTHLY_SALES_TREND_SQL = f"""{_MONTHLY_TREND_SQL}
SELECT order_date, CAST(amount AS DOUBLE) AS sales_amount FROM trend"""

CUMULATIVE_REVENUE_BY_MONTH_SQL = f"""{_MONTHLY_TREND_SQL}
SELECT order_date, CAST(amount AS DOUBLE) AS sales_amount,
       CAST(sum(amount) OVER (ORDER BY order_date) AS DOUBLE) AS cumulative_amount
FROM trend"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_MONTHLY_TREND_SQL}, d AS (
  SELECT order_date, CAST(amount AS DOUBLE) AS sales_amount FROM trend
), p AS (
  SELECT order_date, sales_amount, lag(sales_amount) OVER (ORDER BY order_date) AS previous_amount FROM d
)
SELECT order_date, sales_amount, previous_amount,
       CASE WHEN previous_amount IS NOT NULL AND previous_amount <> 0
            THEN (sales_amount - previous_amount) / previous_amount END AS growth
FROM p"""
