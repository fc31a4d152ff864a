"""What customers buy together, and prices that don't fit their product.

Both jobs first reduce sales to counts per small key (customer and product,
product and price), so a customer or product with a third of all sales weighs
no more than its distinct products or prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.plans.sales import KEPT_SALES_SQL
from tillflow.session import work_area


def product_association_rules(kept: DataFrame, support_percent: int = 5) -> DataFrame:
    """Ordered pairs of products held by at least ``support_percent`` percent of all baskets.

    A basket is the distinct products of one customer.  A pair can't be more
    frequent than either product, so rarer products go before pairs are made;
    what is left of a basket is at most 100 / ``support_percent`` mean
    baskets long, however many products a customer bought.
    """
    spark, run = kept.sparkSession, work_area(kept.sparkSession, "baskets")
    bought = kept.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id")
    bought.distinct().write.parquet(f"{run}/held")
    held = spark.read.schema(bought.schema).parquet(f"{run}/held")
    n = held.select("customer_id").distinct().count()
    products = held.groupBy("product_id").agg(F.count("*").alias("baskets")).where(100 * F.col("baskets") >= support_percent * n)
    products.write.parquet(f"{run}/products")
    products = spark.read.schema(products.schema).parquet(f"{run}/products")
    left = held.join(products, "product_id", "left_semi")
    right = left.select("customer_id", F.col("product_id").alias("other_product_id"))
    # Each pair is counted once, and turned around afterwards.
    pairs = left.join(right, "customer_id").where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("customers"))
    pairs = pairs.where(100 * F.col("customers") >= support_percent * n)
    sides = F.explode(F.array(F.array("product_id", "other_product_id"), F.array("other_product_id", "product_id")))
    both = pairs.select("customers", sides.alias("side")).select(
        F.get("side", F.lit(0)).alias("product_id"), F.get("side", F.lit(1)).alias("other_product_id"), "customers"
    )
    others = products.select(F.col("product_id").alias("other_product_id"), F.col("baskets").alias("other_baskets"))
    confidence = F.col("customers") / F.col("baskets")
    return both.join(products, "product_id").join(others, "other_product_id").select(
        "product_id",
        "other_product_id",
        "customers",
        (F.col("customers") / F.lit(n)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_baskets") / F.lit(n))).alias("lift"),
    )


def usual_prices(kept: DataFrame) -> DataFrame:
    """``product_id, usual_price``: the lower median of the non-null prices of each product's sales."""
    counts = kept.where("product_id IS NOT NULL AND price IS NOT NULL").groupBy("product_id", "price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("price"))
    placed = counts.withColumns({"upto": upto, "all": F.sum("n").over(product)})
    return placed.where(2 * F.col("upto") >= F.col("all")).groupBy("product_id").agg(F.min("price").alias("usual_price"))


def price_outlier_sales(kept: DataFrame, factor: int = 10) -> DataFrame:
    """Sales whose price is more than ``factor`` times the usual price of their product.

    Only the few prices that are too high are looked up among the sales.
    """
    spark, run = kept.sparkSession, work_area(kept.sparkSession, "price_outliers")
    columns = ["order_id", "product_id", "quantity", "price"]
    kept.select(*columns).write.parquet(f"{run}/kept")
    kept = spark.read.schema(kept.select(*columns).schema).parquet(f"{run}/kept")
    prices = kept.where("product_id IS NOT NULL AND price IS NOT NULL").select("product_id", "price").distinct()
    high = prices.join(usual_prices(kept), "product_id").where(
        (F.col("usual_price") > 0) & (F.col("price") > factor * F.col("usual_price"))
    )
    return kept.join(high, ["product_id", "price"]).select(*columns, "usual_price")


PRODUCT_ASSOCIATION_RULES_SQL = f"""WITH {KEPT_SALES_SQL}, held AS (
  SELECT DISTINCT customer_id, product_id FROM kept WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), total AS (SELECT count(DISTINCT customer_id) AS n FROM held),
per AS (SELECT product_id, count(*) AS baskets FROM held GROUP BY 1), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.product_id, p.other_product_id, p.customers, p.customers / n AS support, p.customers / a.baskets AS confidence,
       p.customers / a.baskets / (b.baskets / n) AS lift
FROM pairs p JOIN per a ON a.product_id = p.product_id JOIN per b ON b.product_id = p.other_product_id, total
WHERE 20 * p.customers >= n"""

PRICE_OUTLIER_SALES_SQL = f"""WITH {KEPT_SALES_SQL}, usual AS (
  SELECT product_id, quantile_disc(price, 0.5) AS usual_price FROM kept WHERE price IS NOT NULL GROUP BY 1
)
SELECT order_id, product_id, quantity, price, usual_price FROM kept JOIN usual USING (product_id)
WHERE usual_price > 0 AND price > 10 * usual_price"""
