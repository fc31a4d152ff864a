"""Landing sales lines to kept sales.

A landing line is one CSV data line as received.  The same order id can
arrive on several lines with different contents, and whole files can be
delivered twice.  The *kept sale* of an order id is its first line in file
order ``(ingested_at, source_file, line_no)``; exact repeats of a line are
the same line.  The survivor is chosen before any validation and never by
content or by the physical order of rows.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillflow import schemas
from tillflow.functions import sale_date, strip_space, utc_date
from tillflow.operators import keep_first
from tillflow.tables import TableSet

FILE_ORDER = ["ingested_at", "source_file", "line_no"]
FEED_COLUMNS = schemas.SALES_FEED.fieldNames()
CLEAN_SALES = StructType(
    [StructField(f.name, DateType()) if f.name == "order_date" else f for f in schemas.SALES_FEED.fields]
)
QUARANTINE = StructType(schemas.SALES_FEED.fields + [StructField("reason", StringType())])


def kept_sales(feed: DataFrame) -> DataFrame:
    """One landing line per order id: the first in file order.

    One shuffle on ``order_id``.  A feed of one split, and in larger feeds the
    order ids found on a large share of all lines, are reduced to one line per
    order id in each task before it.  All other order ids are dealt straight to
    partitions that follow the size of the feed, as sorting them beforehand
    drops next to nothing and takes memory for a whole input split.
    """
    if feed.rdd.getNumPartitions() == 1:
        return keep_first(feed, "order_id", FILE_ORDER)
    frequent = _frequent_orders(feed)
    if not frequent:
        return keep_first(_spread(feed, "order_id"), "order_id", FILE_ORDER)
    often = F.coalesce(F.col("order_id").isin(frequent), F.lit(False))
    others = keep_first(_spread(feed.where(~often), "order_id"), "order_id", FILE_ORDER)
    return others.unionByName(keep_first(feed.where(often), "order_id", FILE_ORDER))


# An order id on a larger share of the lines is reduced before the shuffle; there are fewer than 1 / share of them.
FREQUENT_SHARE = 0.005


def _frequent_orders(feed: DataFrame) -> list[int]:
    """Order ids that hold so many of the lines that one task should not get them all."""
    top = F.expr(f"approx_top_k(order_id, {round(1 / FREQUENT_SHARE)})")
    found = feed.where("order_id IS NOT NULL").agg(F.count("*").alias("lines"), top.alias("top")).first()
    return [row["item"] for row in found["top"] or [] if row["count"] > FREQUENT_SHARE * found["lines"]]


def with_sale_date(sales: DataFrame, name: str = "sale_date") -> DataFrame:
    """Add the parsed sale date (null when the text is not a real ``yyyy-MM-dd`` date)."""
    return sales.withColumn(name, sale_date("order_date"))


def dedup_orders_first(feed: DataFrame) -> DataFrame:
    """Kept sales with the line's values unchanged and the date still as text."""
    return kept_sales(feed).select(*FEED_COLUMNS)


def sales_ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean typed sales and the quarantine of kept lines with an unreadable date.

    Returns ``(clean, quarantine)``.  ``clean`` has one row per order id
    whose kept line has a real date, with ``order_date`` as a date;
    ``quarantine`` keeps the raw text of the others plus a reason.  Null
    customer, product, quantity or price do not reject a line.
    """
    return split_by_date(kept_sales(feed))


def write_ingest(feed: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean sales table and the quarantine, computing the kept lines once.

    The kept lines are persisted for the two writes (memory, spilling to
    disk) with their dates, so that each date is read once; a lost executor
    recomputes its part from the landing files, which gives the same rows.
    """
    kept = with_sale_date(kept_sales(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean, quarantine = _split(kept)
        clean.write.parquet(clean_path)
        quarantine.write.parquet(quarantine_path)
    finally:
        kept.unpersist()


def split_by_date(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split already kept lines into ``(clean, quarantine)`` by whether the date is readable.

    Lines that come with their ``sale_date`` are not parsed again.
    """
    return _split(kept if "sale_date" in kept.columns else with_sale_date(kept))


def _split(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean = kept.where(F.col("sale_date").isNotNull()).select(
        *[F.col("sale_date").alias(c) if c == "order_date" else F.col(c) for c in FEED_COLUMNS]
    )
    quarantine = kept.where(F.col("sale_date").isNull()).select(*FEED_COLUMNS, F.lit("bad_date").alias("reason"))
    return clean, quarantine


# Other layouts that shops are known to send, by the text they match.
OTHER_DATE_FORMATS = {"^[0-9]{2}/[0-9]{2}/[0-9]{4}$": "dd/MM/yyyy", "^[0-9]{8}$": "yyyyMMdd"}


def recovered_date(text: str) -> F.Column:
    """A date written in one of the other known layouts; null for anything else and for impossible dates."""
    text = strip_space(text)
    return F.coalesce(*(F.when(text.rlike(like), F.try_to_date(text, form)) for like, form in OTHER_DATE_FORMATS.items()))


def repair_quarantine(store: TableSet) -> DataFrame:
    """Move quarantined lines whose date can be recovered to the clean sales.

    ``store`` holds the tables ``sales`` and ``quarantine``, as the landing
    stream keeps them; both change in one version.  Returns every line that
    was quarantined, with its date where it was recovered.  Repairing again
    finds only what is still quarantined and adds no sale twice.
    """
    lines = store.table("quarantine").withColumns({"raw_date": F.col("order_date"), "order_date": recovered_date("order_date")})
    path = f"{store.root}/_repairs/{uuid.uuid4().hex}"
    lines.withColumn("repaired", F.col("order_date").isNotNull()).write.parquet(path)
    lines = store.spark.read.parquet(path)
    good = lines.where("repaired").join(store.table("sales").select("order_id"), "order_id", "left_anti")
    rest = lines.where("NOT repaired").withColumn("order_date", F.col("raw_date"))
    store.publish(
        appended={"sales": store.stage("sales", good.select(*CLEAN_SALES.fieldNames()))},
        replaced={"quarantine": store.stage("quarantine", rest.select(*QUARANTINE.fieldNames()))},
    )
    return lines.select(
        "order_id", "customer_id", "product_id", "quantity", "price", "raw_date", "order_date", "repaired", "source_file", "line_no"
    )


def sales_line_validation(feed: DataFrame) -> DataFrame:
    """Every distinct landing line labelled valid or with its first failing rule.

    Rules in order: ``bad_date``, ``no_customer``, ``no_product``,
    ``no_quantity``, ``no_price``.  Zero quantities and large prices are
    valid.  Copies of a line are identical, so any copy stands for it.
    """
    lines = feed.dropDuplicates(["source_file", "line_no"])
    reason = (
        F.when(sale_date("order_date").isNull(), "bad_date")
        .when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("quantity").isNull(), "no_quantity")
        .when(F.col("price").isNull(), "no_price")
    )
    return lines.select(
        "source_file",
        "line_no",
        "order_id",
        "order_date",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


TASKS_PER_SPLIT = 4


def _spread(feed: DataFrame, *keys: str) -> DataFrame:
    """Deal the lines of a feed by ``keys`` to partitions that stay small however many lines there are.

    There are four per input split, and at least the session's number of shuffle partitions.
    """
    partitions = small_partitions(feed)
    if partitions <= int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return feed.repartition(*keys)
    return feed.repartition(partitions, *keys)


def small_partitions(feed: DataFrame) -> int:
    """How many partitions keep the lines of a feed in small tasks, however many there are."""
    shuffled = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(TASKS_PER_SPLIT * feed.rdd.getNumPartitions(), shuffled)


def sales_quality_summary(feed: DataFrame) -> DataFrame:
    """Profile of the landing lines as ``(metric, value)`` rows.

    Copies of a line are identical, so the feed is first reduced to one
    row per distinct line with its number of copies and its null flags; all
    metrics follow from that table.  Lines are nearly unique, so they are
    dealt to small partitions before they are counted.
    """
    text = F.col("order_date")
    flags = {
        **{f"null_{c}": F.col(c).isNull() for c in ("customer_id", "product_id", "quantity", "price", "order_date")},
        "bad_order_date": text.isNotNull() & sale_date(text).isNull(),
    }
    lines = _spread(feed, "source_file", "line_no")
    per_line = lines.groupBy("source_file", "line_no", "order_id", *[v.alias(k) for k, v in flags.items()]).agg(
        F.count("*").alias("copies")
    )
    counts = per_line.agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_lines"),
        *[F.sum(F.when(F.col(k), F.col("copies")).otherwise(0)).alias(k) for k in flags],
    )
    per_order = per_line.groupBy("order_id").agg(F.count("*").alias("n"))
    orders = per_order.agg(
        F.count("*").alias("distinct_order_ids"), F.count_if(F.col("n") >= 2).alias("repeated_order_ids")
    )
    return _long(counts).unionByName(_long(orders))


def _long(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into ``(metric, value)`` rows."""
    cols = one_row.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return one_row.selectExpr(f"stack({len(cols)}, {pairs}) AS (metric, value)").select(
        "metric", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Kept sales that arrived more than seven days after their order date (UTC)."""
    kept = with_sale_date(kept_sales(feed))
    lag = F.datediff(utc_date("ingested_at"), F.col("sale_date"))
    return kept.where(F.col("sale_date").isNotNull() & (lag > 7)).select(
        "order_id",
        F.col("sale_date").alias("order_date"),
        "ingested_at",
        "source_file",
        lag.cast("int").alias("lag_days"),
    )


def redelivered_files(feed: DataFrame) -> DataFrame:
    """Landing files in which some line was delivered more than once.

    A file has a repeated line exactly when it has more rows than distinct
    line numbers; one aggregation per file answers both counts.
    """
    per_file = feed.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("distinct_lines"), F.count("*").alias("total_rows")
    )
    return per_file.where(F.col("total_rows") > F.col("distinct_lines"))


def conflicting_duplicate_orders(feed: DataFrame) -> DataFrame:
    """Order ids sent on several distinct lines, their distinct versions, and the kept line.

    A version is the tuple ``(customer_id, product_id, quantity, price,
    order_date text)`` with nulls equal to nulls (compared as a struct).
    The kept line is the first by file order, the same rule as
    :func:`kept_sales`, found here as the minimum position.
    """
    lines = feed.dropDuplicates(["source_file", "line_no"])
    version = F.struct("customer_id", "product_id", "quantity", "price", "order_date")
    first = F.min(F.struct(*FILE_ORDER))
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count_distinct(version).alias("versions"), first.alias("kept")
    )
    return per_order.where(F.col("lines") >= 2).select(
        "order_id",
        "lines",
        "versions",
        F.col("kept.source_file").alias("kept_source_file"),
        F.col("kept.line_no").alias("kept_line_no"),
    )


# Reference SQL (DuckDB) over the landing table ``sales_feed``.  Used by the
# tests to check the plans above; ``KEPT_SALES_SQL`` is the shared CTE.
KEPT_SALES_SQL = """kept AS (
  SELECT * FROM sales_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, source_file, line_no) = 1
)"""

SALE_DATE_SQL = "CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE)"

DEDUP_ORDERS_FIRST_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, line_no, ingested_at FROM kept"""

SALES_INGEST_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT order_id, customer_id, product_id, quantity, price, {SALE_DATE_SQL} AS order_date,
       source_file, line_no, ingested_at
FROM kept WHERE {SALE_DATE_SQL} IS NOT NULL"""

SALES_LINE_VALIDATION_SQL = f"""WITH lines AS (
  SELECT * FROM sales_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
), labelled AS (
  SELECT source_file, line_no, order_id, order_date,
         CASE WHEN {SALE_DATE_SQL} IS NULL THEN 'bad_date'
              WHEN customer_id IS NULL THEN 'no_customer'
              WHEN product_id IS NULL THEN 'no_product'
              WHEN quantity IS NULL THEN 'no_quantity'
              WHEN price IS NULL THEN 'no_price' END AS reason
  FROM lines
)
SELECT source_file, line_no, order_id, order_date, reason IS NULL AS valid, reason FROM labelled"""

SALES_QUALITY_SUMMARY_SQL = f"""WITH per_order AS (
  SELECT order_id, count(DISTINCT (source_file, line_no)) AS n FROM sales_feed GROUP BY order_id
)
SELECT 'rows' AS metric, count(*)::BIGINT AS value FROM sales_feed
UNION ALL SELECT 'distinct_lines', (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM sales_feed))::BIGINT
UNION ALL SELECT 'distinct_order_ids', (SELECT count(*) FROM per_order)::BIGINT
UNION ALL SELECT 'repeated_order_ids', (SELECT count(*) FROM per_order WHERE n >= 2)::BIGINT
UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM sales_feed
UNION ALL SELECT 'null_product_id', count(*) FILTER (WHERE product_id IS NULL)::BIGINT FROM sales_feed
UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE quantity IS NULL)::BIGINT FROM sales_feed
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL)::BIGINT FROM sales_feed
UNION ALL SELECT 'null_order_date', count(*) FILTER (WHERE order_date IS NULL)::BIGINT FROM sales_feed
UNION ALL SELECT 'bad_order_date',
  count(*) FILTER (WHERE order_date IS NOT NULL AND {SALE_DATE_SQL} IS NULL)::BIGINT FROM sales_feed"""

LATE_ARRIVALS_SQL = f"""WITH {KEPT_SALES_SQL}, dated AS (
  SELECT *, {SALE_DATE_SQL} AS sale_date,
         CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date FROM kept
)
SELECT order_id, sale_date AS order_date, ingested_at, source_file,
       CAST(arrival_date - sale_date AS INTEGER) AS lag_days
FROM dated WHERE sale_date IS NOT NULL AND arrival_date - sale_date > 7"""

REDELIVERED_FILES_SQL = """SELECT source_file, count(DISTINCT line_no)::BIGINT AS distinct_lines, count(*)::BIGINT AS total_rows
FROM sales_feed GROUP BY source_file HAVING count(*) > count(DISTINCT line_no)"""

CONFLICTING_DUPLICATE_ORDERS_SQL = """WITH lines AS (
  SELECT * FROM sales_feed QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, source_file, line_no) AS pos FROM lines
)
SELECT order_id, count(*)::BIGINT AS lines,
       count(DISTINCT (customer_id, product_id, quantity, price, order_date))::BIGINT AS versions,
       max(source_file) FILTER (WHERE pos = 1) AS kept_source_file,
       max(line_no) FILTER (WHERE pos = 1) AS kept_line_no
FROM ranked GROUP BY order_id HAVING count(*) >= 2"""

QUARANTINE_REPAIR_SQL = f"""WITH {KEPT_SALES_SQL}, quarantined AS (
  SELECT *, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                   THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE)
                 WHEN regexp_full_match(trim(order_date), '[0-9]{{8}}')
                   THEN CAST(try_strptime(trim(order_date), '%Y%m%d') AS DATE) END AS recovered
  FROM kept WHERE {SALE_DATE_SQL} IS NULL
)
SELECT order_id, customer_id, product_id, quantity, price, order_date AS raw_date, recovered AS order_date,
       recovered IS NOT NULL AS repaired, source_file, line_no
FROM quarantined"""
