"""Customer scores, product launches and a demand forecast, from dated kept sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import amount, month_index, month_start
from tillflow.operators import global_rank_and_running_sum
from tillflow.plans.reports import money_sum
from tillflow.plans.sales import KEPT_SALES_SQL, SALE_DATE_SQL, with_sale_date
from tillflow.session import work_area

SCORES = 5


def customer_rfm_scores(kept: DataFrame) -> DataFrame:
    """Recency, frequency and revenue scores from 1 to 5 (best) per customer.

    A score tells how large a share of all customers has a strictly lower
    value, so equal values get equal scores.  Shares are found among the
    distinct values, whose running count needs no window over all customers.
    """
    dated = with_sale_date(kept).where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    per = dated.groupBy("customer_id").agg(
        F.max("sale_date").alias("recency"), F.count("*").alias("frequency"), money_sum(amount()).alias("monetary")
    )
    path = f"{work_area(kept.sparkSession, 'customer_scores')}/values"
    per.write.parquet(path)
    scored = per = kept.sparkSession.read.schema(per.schema).parquet(path)
    n = per.count()
    for value in ("recency", "frequency", "monetary"):
        counts = per.groupBy(value).agg(F.count("*").alias("own"))
        counts = global_rank_and_running_sum(counts, [F.col(value)], "own", "nth", "upto")
        score = F.floor(F.lit(SCORES) * (F.col("upto") - F.col("own")) / F.lit(max(1, n))) + 1
        scored = scored.join(counts.select(value, score.cast("int").alias(f"{value}_score")), value)
    return scored.select("customer_id", "recency_score", "frequency_score", "monetary_score")


def _monthly_units(kept: DataFrame) -> DataFrame:
    dated = with_sale_date(kept).where("product_id IS NOT NULL AND sale_date IS NOT NULL")
    units = F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    return dated.groupBy("product_id", month_start("sale_date").alias("month")).agg(units)


def product_first_sale_month(kept: DataFrame) -> DataFrame:
    """The month of each product's first dated sale, and the units sold in it."""
    first = _monthly_units(kept).groupBy("product_id").agg(F.min(F.struct("month", "units")).alias("first"))
    return first.select("product_id", F.col("first.month").alias("first_month"), F.col("first.units").alias("units"))


def product_demand_forecast(kept: DataFrame, months: int = 12) -> DataFrame:
    """Units per product expected in the latest month, as a test, and in the month after it.

    A product sells few units a month, so its last month says little.  The
    forecast is its mean over up to ``months`` months before the one
    forecast; months without sales count as zero.  ``actual_units`` is what
    was sold in the test month, null for the month to come.
    """
    spark, run = kept.sparkSession, work_area(kept.sparkSession, "demand")
    dated = with_sale_date(kept).agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    _monthly_units(kept).write.parquet(f"{run}/units")
    units = spark.read.parquet(f"{run}/units")
    span = dated.select(month_index("first").alias("first"), month_index("last").alias("last"), month_start("last").alias("month")).first()
    if span.last is None:
        return spark.createDataFrame([], "product_id bigint, month date, forecast_units double, actual_units bigint")
    at = month_index("month")
    ahead = []
    for step in (0, 1):
        target = span.last + step
        length = max(1, min(months, target - span.first))
        ahead.append(F.struct(
            F.add_months(F.lit(span.month), step).alias("month"),
            (F.sum(F.when((at >= target - length) & (at < target), F.col("units")).otherwise(0)) / length).alias("forecast_units"),
            (F.sum(F.when(at == target, F.col("units")).otherwise(0)) if step == 0 else F.lit(None)).cast("bigint").alias("actual_units"),
        ))
    known = units.groupBy("product_id").agg(F.array(*ahead).alias("ahead"), F.min(at).alias("since"))
    return known.where(F.col("since") < span.last).select("product_id", F.inline("ahead"))


_DATED = f"""WITH {KEPT_SALES_SQL}, dated AS (
  SELECT *, {SALE_DATE_SQL} AS sale_date FROM kept WHERE {SALE_DATE_SQL} IS NOT NULL
)"""

CUSTOMER_RFM_SCORES_SQL = f"""{_DATED}, per AS (
  SELECT customer_id, max(sale_date) AS r, count(*) AS f, coalesce(sum(quantity * price), 0) AS m
  FROM dated WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY f) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY m) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM per"""

PRODUCT_FIRST_SALE_MONTH_SQL = f"""{_DATED}, firsts AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CAST(date_trunc('month', min(sale_date) OVER (PARTITION BY product_id)) AS DATE) AS first_month
  FROM dated WHERE product_id IS NOT NULL
)
SELECT product_id, first_month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM firsts WHERE month = first_month GROUP BY 1, 2"""
