"""Customer, calendar, place and weather analytics over kept sales.

Aggregates that group by a profile attribute (city, company, weather,
temperature) first reduce sales to one row per customer (or per customer
and month) with exact decimal sums; only that reduced table meets the
user documents.  A customer owning a large share of all sales therefore
never forms a hot join partition, and no sale row crosses the network
for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import amount, money_to_double, month_index, month_start
from tillflow.operators import global_rank_and_running_sum
from tillflow.plans.model import customer_weather
from tillflow.plans.reports import customer_revenue, money_sum
from tillflow.plans.sales import KEPT_SALES_SQL, SALE_DATE_SQL, with_sale_date
from tillflow.plans.users import CURRENT_USERS_SQL
from tillflow.plans.weather import PARSED_OBS_SQL
from tillflow.session import checkpoint_root


def _dated(kept: DataFrame) -> DataFrame:
    """Kept sales with a non-null customer and a readable date, plus ``month``."""
    d = with_sale_date(kept)
    return d.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull()).withColumn(
        "month", month_start("sale_date")
    )


def customer_order_summary(kept: DataFrame) -> DataFrame:
    """Per customer: first and last order date, sales, distinct products, revenue."""
    d = with_sale_date(kept).where(F.col("customer_id").isNotNull())
    return d.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_order_date"),
        F.max("sale_date").alias("last_order_date"),
        F.count("*").alias("sales"),
        F.count_distinct("product_id").alias("products"),
        money_to_double(money_sum(amount())).alias("revenue"),
    )


def monthly_active_customers(kept: DataFrame) -> DataFrame:
    """Distinct buying customers per calendar month (months with sales only)."""
    return _dated(kept).groupBy("month").agg(F.count_distinct("customer_id").alias("customers"))


def approx_distinct_customers_per_month(kept: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct buying customers per month (relative error ``rsd``)."""
    return _dated(kept).groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def _first_months(kept: DataFrame) -> DataFrame:
    return _dated(kept).groupBy("customer_id").agg(F.min("month").alias("cohort_month"))


def monthly_new_customers(kept: DataFrame) -> DataFrame:
    """Customers per month of their first dated purchase."""
    return _first_months(kept).groupBy(F.col("cohort_month").alias("month")).agg(
        F.count("*").alias("new_customers")
    )


def cohort_retention(kept: DataFrame) -> DataFrame:
    """Active customers by first-purchase month and whole months since it.

    Sales are first reduced to distinct ``(customer, month)`` pairs; the
    cohort month is then a window minimum over a customer's pairs, a few
    dozen rows even for the heaviest buyer, so the sales are read once.
    """
    active = _dated(kept).select("customer_id", "month").distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (month_index("month") - month_index("cohort_month")).cast("int")
    return joined.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )


def rolling_3_month_revenue_per_customer(kept: DataFrame) -> DataFrame:
    """Each customer's revenue over the current and two previous calendar months.

    Rows only for months in which the customer bought.  The window runs
    over the customer's monthly totals (a few dozen rows per customer),
    ranged on a month number so that missing months count as 0.
    """
    monthly = _dated(kept).groupBy("customer_id", "month").agg(money_sum(amount()).alias("revenue"))
    w = Window.partitionBy("customer_id").orderBy(month_index("month")).rangeBetween(-2, 0)
    return monthly.select("customer_id", "month", money_to_double(F.sum("revenue").over(w)).alias("revenue_3m"))


def product_price_history(kept: DataFrame) -> DataFrame:
    """First, last, lowest and highest price and distinct prices per product, in file order."""
    pos = F.struct("ingested_at", "source_file", "line_no")
    priced = kept.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("product_id").agg(
        F.min_by("price", pos).alias("first_price"),
        F.max_by("price", pos).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("price").alias("distinct_prices"),
    )


def customer_revenue_pareto(kept: DataFrame) -> DataFrame:
    """Customers ranked by revenue with their cumulative share of all revenue.

    The rank and running sum are computed per range partition (see
    :func:`global_rank_and_running_sum`); the grand total is one scalar.
    """
    revenue = customer_revenue(kept)
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    ranked = global_rank_and_running_sum(revenue, order, "revenue", "rank", "running")
    # Read from the ranked rows, which are already materialized.
    total = ranked.agg(F.sum("revenue")).first()[0]
    share = (
        F.lit(None).cast("double")
        if total is None or total == 0
        else money_to_double(F.col("running")) / F.lit(float(total))
    )
    return ranked.select("rank", "customer_id", money_to_double("revenue").alias("total_sales"), share.alias("cumulative_share"))


def _per_customer(kept: DataFrame, *keys: str) -> DataFrame:
    """Sales count, amount count and exact amount sum per customer (and ``keys``)."""
    return (
        kept.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *keys)
        .agg(F.count("*").alias("sales"), F.count(amount()).alias("amounts"), F.sum(amount()).alias("revenue"))
    )


def _mean_amount() -> F.Column:
    """Exact sum of non-null amounts over their count, as double; null when there are none."""
    return F.when(F.sum("amounts") > 0, money_to_double(F.sum("revenue")) / F.sum("amounts"))


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,2)"))


def unknown_customer_sales(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Sales and revenue per customer id that has no user document at all."""
    known = docs.select(F.col("id").alias("customer_id")).distinct()
    return _per_customer(kept).join(known, "customer_id", "left_anti").select(
        "customer_id", "sales", money_to_double(F.coalesce("revenue", F.lit(0))).alias("revenue")
    )


def _by_profile(kept: DataFrame, users: DataFrame, field: str, name: str) -> DataFrame:
    per_customer = _per_customer(kept)
    attrs = users.select(F.col("id").alias("customer_id"), F.col(field).alias(name)).where(F.col(name).isNotNull())
    return (
        per_customer.join(attrs, "customer_id")
        .groupBy(name)
        .agg(
            F.count("*").alias("customers"),
            F.sum("sales").cast("bigint").alias("sales"),
            money_to_double(_zero_if_null("revenue")).alias("revenue"),
        )
    )


def sales_by_city(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, sales and revenue per city of the customers' current addresses."""
    return _by_profile(kept, users, "address.city", "city")


def sales_by_company(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, sales and revenue per employer company name."""
    return _by_profile(kept, users, "company.name", "company_name")


def avg_sales_per_weather(kept: DataFrame, users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Mean sale amount per weather condition at the customer's location.

    The mean is the exact decimal sum divided by the number of non-null
    amounts, as double.  The condition is a snapshot, not the sale day's.
    """
    return mean_amount_per_weather(_per_customer(kept), users, snapshot)


def mean_amount_per_weather(per_customer: DataFrame, users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``avg_sales_per_weather`` from each customer's ``revenue`` and number of ``amounts``."""
    joined = per_customer.join(customer_weather(users, snapshot), "customer_id")
    grouped = joined.where(F.col("main_weather").isNotNull()).groupBy("main_weather")
    return grouped.agg(_mean_amount().alias("sales_amount"))


def temperature_band_sales(kept: DataFrame, users: DataFrame, snapshot: DataFrame, width: float = 5.0) -> DataFrame:
    """Sales and mean amount per temperature band (kelvin) at the customer's location."""
    joined = _per_customer(kept).join(customer_weather(users, snapshot), "customer_id")
    band = (F.floor(F.col("temperature") / width) * width).cast("double")
    return (
        joined.where(F.col("temperature").isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            _mean_amount().alias("mean_amount"),
        )
    )


def monthly_sales_by_weather(kept: DataFrame, users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Sales count and revenue per month and weather condition at the customer's location."""
    per = _per_customer(_dated(kept), "month")
    joined = per.join(customer_weather(users, snapshot), "customer_id").where(F.col("main_weather").isNotNull())
    return joined.groupBy("month", "main_weather").agg(
        F.sum("sales").cast("bigint").alias("sales"), money_to_double(_zero_if_null("revenue")).alias("revenue")
    )


def sales_temperature_regression(kept: DataFrame, users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Least-squares line of sale amount on local temperature: n, slope, intercept, r2.

    Each customer contributes (n_c, sum y, sum y^2) at one temperature x_c,
    so sales are reduced per customer first.  Sums are centered on the
    global means (two passes over the per-customer table) to avoid the
    cancellation of the textbook one-pass formula.
    """
    per = (
        kept.where(F.col("customer_id").isNotNull() & amount().isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(amount()).alias("sy"),
            F.sum(amount() * amount()).alias("syy"),
            F.min(amount()).alias("low"),
            F.max(amount()).alias("high"),
        )
        .join(customer_weather(users, snapshot).where(F.col("temperature").isNotNull()), "customer_id")
        .select("n", F.col("temperature").alias("x"), money_to_double("sy").alias("sy"), F.col("syy").cast("double"), "low", "high")
    )
    # One row per customer, read by both passes: materialize it once.
    checkpoint_root(kept.sparkSession)
    per = per.checkpoint(eager=True)
    head = per.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")).alias("sx"), F.sum("sy").alias("sy"),
                   F.min("x").alias("coldest"), F.max("x").alias("warmest"),
                   F.min("low").alias("low"), F.max("high").alias("high")).first()
    n = int(head["n"] or 0)
    spark = kept.sparkSession
    schema = "n bigint, slope double, intercept double, r2 double"
    # Told by the values themselves: sums around a rounded mean are not exactly zero.
    if n < 2 or head["coldest"] == head["warmest"]:
        return spark.createDataFrame([(n, None, None, None)], schema)
    mx, my = head["sx"] / n, head["sy"] / n
    dx = F.col("x") - F.lit(mx)
    sums = per.agg(
        F.sum(F.col("n") * dx * dx).alias("sxx"),
        F.sum(dx * (F.col("sy") - F.col("n") * F.lit(my))).alias("sxy"),
        F.sum(F.col("syy") - F.lit(2 * my) * F.col("sy") + F.col("n") * F.lit(my * my)).alias("syy"),
    )
    slope = F.col("sxy") / F.col("sxx")
    fit = F.col("sxx") > 0
    r2 = F.when(F.lit(head["low"] == head["high"]) | (F.col("syy") <= 0), F.lit(1.0)).otherwise(F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return sums.select(
        F.lit(n).cast("bigint").alias("n"),
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.lit(my) - slope * F.lit(mx)).alias("intercept"),
        F.when(fit, r2).alias("r2"),
    )


def approx_amount_quantiles_per_month(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per month.

    ``percentile_approx`` keeps a mergeable quantile sketch per month in
    each task; its rank error is at most n / ``accuracy``.
    """
    d = with_sale_date(kept).where(F.col("sale_date").isNotNull())
    q = F.percentile_approx(amount(), [0.5, 0.9], accuracy)
    per = d.where(amount().isNotNull()).groupBy(month_start("sale_date").alias("month")).agg(q.alias("q"))
    return per.select("month", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def approx_heavy_hitter_products(kept: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Units per product are a partial aggregate (one row per product per
    task), which is small enough to be exact, so the reported units carry
    no estimation error; the threshold is a single scalar.
    """
    units = (
        kept.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    checkpoint_root(kept.sparkSession)
    units = units.checkpoint(eager=True)
    total = units.agg(F.sum("units")).first()[0] or 0
    return units.where(F.col("units") >= F.lit(share * total)).where(F.lit(total > 0))


def product_sales_by_month(kept: DataFrame) -> DataFrame:
    """Sales count, units and revenue per product and calendar month of dated kept sales."""
    dated = with_sale_date(kept).where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    return dated.groupBy("product_id", month_start("sale_date").alias("month")).agg(
        F.count("*").alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        money_to_double(money_sum(amount())).alias("revenue"),
    )


def landing_file_summary(feed: DataFrame, kept: DataFrame) -> DataFrame:
    """Ingest outcome per landing file: lines, copies, kept lines, quarantined, superseded.

    ``kept`` are the kept lines of ``feed``.  A distinct line of a file is
    kept when it is its order id's first line, quarantined when it is kept
    but its date is unreadable, and superseded when another line of its
    order id was kept.  Lines are reduced per file before the join with the
    kept positions, which carry only file and line.
    """
    lines = feed.groupBy("source_file", "line_no").agg(
        F.count("*").alias("copies"), F.min("ingested_at").alias("ingested_at")
    )
    winners = with_sale_date(kept).select(
        "source_file", "line_no", F.lit(True).alias("won"), F.col("sale_date").isNull().alias("bad_date")
    )
    joined = lines.join(winners, ["source_file", "line_no"], "left")
    return joined.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count("*").alias("lines"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_if(F.col("won").isNotNull()).alias("kept"),
        F.count_if(F.col("won").isNotNull() & F.col("bad_date")).alias("quarantined"),
        F.count_if(F.col("won").isNull()).alias("superseded"),
    )


def sales_by_zipcode(kept: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, sales and revenue per five-digit zip code of the customers' current addresses.

    The zip code is the address text trimmed and cut before a ``-NNNN``
    extension; empty codes are left out.
    """
    zipcode = F.regexp_replace(F.trim(F.col("address.zipcode")), r"-[0-9]{4}$", "")
    attrs = users.select(F.col("id").alias("customer_id"), zipcode.alias("zipcode")).where(
        F.col("zipcode").isNotNull() & (F.col("zipcode") != "")
    )
    return (
        _per_customer(kept)
        .join(attrs, "customer_id")
        .groupBy("zipcode")
        .agg(
            F.count("*").alias("customers"),
            F.sum("sales").cast("bigint").alias("sales"),
            money_to_double(_zero_if_null("revenue")).alias("revenue"),
        )
    )


def monthly_lapsed_customers(kept: DataFrame) -> DataFrame:
    """Customers per month of their last dated purchase: who stopped buying when."""
    last = _dated(kept).groupBy("customer_id").agg(F.max("month").alias("month"))
    return last.groupBy("month").agg(F.count("*").alias("customers"))


# Reference SQL (DuckDB).
_DATED_SQL = f"""WITH {KEPT_SALES_SQL}, dated AS (
  SELECT *, {SALE_DATE_SQL} AS sale_date, date_trunc('month', {SALE_DATE_SQL})::DATE AS month FROM kept
)"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""{_DATED_SQL}
SELECT customer_id, min(sale_date) AS first_order_date, max(sale_date) AS last_order_date, count(*)::BIGINT AS sales,
       count(DISTINCT product_id)::BIGINT AS products, CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS revenue
FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""{_DATED_SQL}
SELECT month, count(DISTINCT customer_id)::BIGINT AS customers FROM dated
WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY month"""

MONTHLY_NEW_CUSTOMERS_SQL = f"""{_DATED_SQL}, firsts AS (
  SELECT customer_id, min(month) AS month FROM dated
  WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT month, count(*)::BIGINT AS new_customers FROM firsts GROUP BY month"""

COHORT_RETENTION_SQL = f"""{_DATED_SQL}, active AS (
  SELECT DISTINCT customer_id, month FROM dated WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*)::BIGINT AS active_customers
FROM active JOIN cohorts USING (customer_id) GROUP BY ALL"""

ROLLING_3_MONTH_REVENUE_PER_CUSTOMER_SQL = f"""{_DATED_SQL}, monthly AS (
  SELECT customer_id, month, coalesce(sum(quantity * price), 0) AS revenue FROM dated
  WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT a.customer_id, a.month, CAST(sum(b.revenue) AS DOUBLE) AS revenue_3m
FROM monthly a JOIN monthly b ON a.customer_id = b.customer_id
 AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.customer_id, a.month"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT product_id, arg_min(price, (ingested_at, source_file, line_no)) AS first_price,
       arg_max(price, (ingested_at, source_file, line_no)) AS last_price, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT price)::BIGINT AS distinct_prices
FROM kept WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id"""

CUSTOMER_REVENUE_PARETO_SQL = f"""WITH {KEPT_SALES_SQL}, revenue AS (
  SELECT customer_id, coalesce(sum(quantity * price), 0) AS revenue FROM kept
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank, customer_id, revenue,
         sum(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING) AS running,
         sum(revenue) OVER () AS total
  FROM revenue
)
SELECT rank::BIGINT AS rank, customer_id, CAST(revenue AS DOUBLE) AS total_sales,
       CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share
FROM ranked"""

_PER_CUSTOMER_SQL = f"""WITH {KEPT_SALES_SQL}, {CURRENT_USERS_SQL}, sales AS (
  SELECT k.*, k.quantity * k.price AS amount, u.address.city AS city, u.company.name AS company_name,
         u.address.geo.lat AS lat, u.address.geo.lng AS lng
  FROM kept k JOIN current_users u ON u.id = k.customer_id
)"""

UNKNOWN_CUSTOMER_SALES_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT customer_id, count(*)::BIGINT AS sales, CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS revenue
FROM kept WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM user_docs)
GROUP BY customer_id"""

SALES_BY_CITY_SQL = f"""{_PER_CUSTOMER_SQL}
SELECT city, count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS sales,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM sales WHERE city IS NOT NULL GROUP BY city"""

SALES_BY_COMPANY_SQL = f"""{_PER_CUSTOMER_SQL}
SELECT company_name, count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS sales,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM sales WHERE company_name IS NOT NULL GROUP BY company_name"""

_WEATHER_SALES_SQL = f"""{_PER_CUSTOMER_SQL}, {PARSED_OBS_SQL}, wsales AS (
  SELECT s.*, {SALE_DATE_SQL} AS sale_date, w.main_weather, w.temperature
  FROM sales s JOIN snapshot w ON w.lat = s.lat AND w.lng = s.lng
)"""

AVG_SALES_PER_WEATHER_SQL = f"""{_WEATHER_SALES_SQL}
SELECT main_weather, CAST(sum(amount) AS DOUBLE) / count(amount) AS sales_amount
FROM wsales WHERE main_weather IS NOT NULL GROUP BY main_weather"""

TEMPERATURE_BAND_SALES_SQL = f"""{_WEATHER_SALES_SQL}
SELECT CAST(5 * floor(temperature / 5) AS DOUBLE) AS band_start, count(*)::BIGINT AS sales,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount
FROM wsales WHERE temperature IS NOT NULL GROUP BY 1"""

MONTHLY_SALES_BY_WEATHER_SQL = f"""{_WEATHER_SALES_SQL}
SELECT date_trunc('month', sale_date)::DATE AS month, main_weather, count(*)::BIGINT AS sales,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM wsales WHERE sale_date IS NOT NULL AND main_weather IS NOT NULL GROUP BY ALL"""

SALES_TEMPERATURE_REGRESSION_SQL = f"""{_WEATHER_SALES_SQL}, pts AS (
  SELECT CAST(amount AS DOUBLE) AS y, temperature AS x FROM wsales WHERE amount IS NOT NULL AND temperature IS NOT NULL
)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM pts"""

PRODUCT_SALES_BY_MONTH_SQL = f"""{_DATED_SQL}
SELECT product_id, month, count(*)::BIGINT AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS revenue
FROM dated WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, month"""

LANDING_FILE_SUMMARY_SQL = f"""WITH {KEPT_SALES_SQL}, lines AS (
  SELECT source_file, line_no, count(*) AS copies, min(ingested_at) AS ingested_at
  FROM sales_feed GROUP BY source_file, line_no
), winners AS (
  SELECT source_file, line_no, {SALE_DATE_SQL} IS NULL AS bad_date FROM kept
)
SELECT l.source_file, min(l.ingested_at) AS ingested_at, count(*)::BIGINT AS lines, sum(l.copies)::BIGINT AS rows,
       count(w.line_no)::BIGINT AS kept, count(*) FILTER (WHERE w.bad_date)::BIGINT AS quarantined,
       count(*) FILTER (WHERE w.line_no IS NULL)::BIGINT AS superseded
FROM lines l LEFT JOIN winners w USING (source_file, line_no) GROUP BY l.source_file"""

SALES_BY_ZIPCODE_SQL = f"""{_PER_CUSTOMER_SQL}, zipped AS (
  SELECT s.*, regexp_replace(trim(u.address.zipcode), '-[0-9]{{4}}$', '') AS zipcode
  FROM sales s JOIN current_users u ON u.id = s.customer_id
)
SELECT zipcode, count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS sales,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM zipped WHERE zipcode IS NOT NULL AND zipcode <> '' GROUP BY zipcode"""

MONTHLY_LAPSED_CUSTOMERS_SQL = f"""{_DATED_SQL}, last AS (
  SELECT customer_id, max(month) AS month FROM dated
  WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT month, count(*)::BIGINT AS customers FROM last GROUP BY month"""
