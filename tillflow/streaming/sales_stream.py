"""Landing sales lines as a stream: first line per order id, exactly once.

Landing files arrive in a folder and are read with Structured Streaming,
whole files per micro-batch, in arrival order.

The first line of each order id is kept by a stateful streaming
aggregate: per order id the state store holds the smallest line by file
position ``(ingested_at, source_file, line_no)``, together with the
timestamp of the micro-batch in which that line arrived.  In update mode
each micro-batch emits only the order ids it touched; a first line is new
exactly when it carries the current batch's timestamp.  A later line for a
stored order id, or a copy of a line from a file delivered again, never
changes the stored first line, so it is ignored.  Should a line that goes
before the stored one arrive late, it takes that one's place: the stored
line is noted as withdrawn and the right one is added, so readers see what a
batch job over all files would give, and no stored row is written again.
The work per batch is proportional to the batch, not to the history; the
state lives in the checkpoint and, while the job runs, in RocksDB on local
disk, as a line per order id soon outgrows the executors' memory.

Each micro-batch's new first lines then go through ``foreachBatch``: the
kept lines, the clean sales, the quarantine of unreadable dates and the
files that supplied kept lines are written as new folders, consumers add
their own tables, and everything is published as one version of a
:class:`~tillflow.tables.TableSet` tagged with the batch id.  A batch that
Spark replays after a failure finds its tag already published and does
nothing; a batch that stopped before publishing is recomputed from the
same state version.  Together with the stream checkpoint this makes every
table exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillflow import schemas
from tillflow.functions import amount, month_start
from tillflow.functions.columns import utc_date
from tillflow.plans import enrich, sales
from tillflow.plans.sales import CLEAN_SALES, FILE_ORDER, QUARANTINE
from tillflow.plans.weather import buyer_coordinates
from tillflow.session import RECOMMENDED_CONF
from tillflow.tables import TableSet

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = [name for name in RECOMMENDED_CONF if name.startswith("spark.sql.streaming.stateStore.")]
SUM = DecimalType(38, 2)
# Lines kept at first whose order id later got an earlier line.
WITHDRAWN = StructType([schemas.SALES_FEED[c] for c in ("order_id", *FILE_ORDER)])
# A micro-batch's first lines as they are stored; readers of kept lines leave the last three columns out.
STAGED_LINES = StructType(
    [
        *schemas.SALES_FEED.fields,
        StructField("seen_at", TimestampType()),
        StructField("changed", BooleanType()),
        StructField("sale_date", DateType()),
    ]
)
# Landing files that supplied at least one kept line.
FILES = StructType([StructField("source_file", StringType())])

Staged = tuple[dict[str, str], dict[str, str]]


def first_lines(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per order id, its first line so far and when it was last touched.

    ``first`` is the smallest line by file position with ``seen_at``, the
    timestamp of the micro-batch it arrived in; ``known_since`` and
    ``touched`` are the earliest and latest micro-batch timestamps among the
    order id's lines.
    """
    others = [c for c in schemas.SALES_FEED.fieldNames() if c not in FILE_ORDER and c != "order_id"]
    marked = stream.withColumn("seen_at", F.current_timestamp())
    return marked.groupBy("order_id").agg(
        F.min(F.struct(*FILE_ORDER, *others, "seen_at")).alias("first"),
        F.min("seen_at").alias("known_since"),
        F.max("seen_at").alias("touched"),
    )


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landing lines arriving as Parquet files in ``path``, oldest files first."""
    return (
        spark.readStream.schema(schemas.SALES_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def current(store: TableSet, name: str) -> DataFrame:
    """The rows of a table of lines without those of withdrawn lines."""
    if not store.state()[1].get("withdrawn"):
        return store.table(name)  # a join with no lines would still shuffle the whole table
    return store.table(name).join(store.table("withdrawn"), ["order_id", *FILE_ORDER], "left_anti").select(
        *store.tables[name].fieldNames()
    )


class Consumer:
    """A part of the stream job that keeps its own tables up to date from newly kept lines."""

    tables: dict[str, StructType] = {}

    def apply(self, store: TableSet, kept: DataFrame, withdrawn: DataFrame | None = None) -> Staged:
        """Stage this batch's changes; returns ``(appended, replaced)`` folders by table.

        ``kept`` holds the batch's lines with their ``sale_date``.
        ``withdrawn`` holds lines kept earlier that no longer count, if there are any.
        """
        raise NotImplementedError


def signed(kept: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
    """Lines to count (``sign`` 1) and to take back (-1)."""
    kept = kept.withColumn("sign", F.lit(1))
    return kept if withdrawn is None else kept.unionByName(withdrawn.withColumn("sign", F.lit(-1)))


class CustomerTotals(Consumer):
    """Per-customer exact sales totals, counting each order id once."""

    tables = {
        "customer_totals": StructType(
            [StructField("customer_id", LongType()), StructField("revenue", SUM), StructField("sales", LongType())]
        )
    }

    def apply(self, store: TableSet, kept: DataFrame, withdrawn: DataFrame | None = None) -> Staged:
        batch = (
            signed(kept, withdrawn)
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.coalesce(F.sum(amount() * F.col("sign")), F.lit(0)).cast(SUM).alias("b_revenue"),
                F.sum("sign").alias("b_sales"),
            )
        )
        stored = store.table("customer_totals")
        merged = stored.join(batch, "customer_id", "full_outer").select(
            "customer_id",
            (F.coalesce("revenue", F.lit(0).cast(SUM)) + F.coalesce("b_revenue", F.lit(0).cast(SUM)))
            .cast(SUM)
            .alias("revenue"),
            (F.coalesce("sales", F.lit(0)) + F.coalesce("b_sales", F.lit(0))).alias("sales"),
        ).where("sales > 0")
        return {}, {"customer_totals": store.stage("customer_totals", merged)}

    @staticmethod
    def result(store: TableSet) -> DataFrame:
        return store.table("customer_totals").select("customer_id", F.col("revenue").cast("double").alias("total_sales"))


class EnrichedSales(Consumer):
    """Newly kept lines enriched with static customer profiles (user document and weather)."""

    def __init__(self, profiles: DataFrame):
        self.profiles = profiles
        self.tables = {"enriched": StructType(enrich.ENRICHED_SCHEMA.fields + [schemas.SALES_FEED[c] for c in FILE_ORDER])}

    def apply(self, store: TableSet, kept: DataFrame, withdrawn: DataFrame | None = None) -> Staged:
        rows = enrich.enrich(kept, self.profiles).select(*schemas.SALES_CSV.fieldNames(), *enrich.profile_fields(), *FILE_ORDER)
        return {"enriched": store.stage("enriched", rows)}, {}

    @staticmethod
    def result(store: TableSet) -> DataFrame:
        return current(store, "enriched").select(*enrich.ENRICHED_SCHEMA.fieldNames())


Lookup = Callable[[DataFrame], DataFrame]


class WeatherLookup(Consumer):
    """Look up the weather of each new buyer coordinate once, the first time a sale needs it.

    ``users`` are the current user documents; ``lookup`` turns a frame of
    ``(lat, lng)`` into snapshot rows (such as a join with saved lookups,
    or a call to the service through ``lookup_weather``).  Coordinates
    asked once are remembered, whether or not the lookup gave weather; the
    result leaves out those whose only sales were withdrawn.
    """

    SNAPSHOT = StructType(
        [
            StructField("lat", StringType()),
            StructField("lng", StringType()),
            StructField("main_weather", StringType()),
            StructField("description", StringType()),
            StructField("temperature", schemas.DoubleType()),
            StructField("humidity", LongType()),
            StructField("coord_lat", schemas.DoubleType()),
            StructField("coord_lon", schemas.DoubleType()),
            StructField("fetched_at", schemas.TimestampType()),
        ]
    )
    COORDS = StructType([StructField("lat", StringType()), StructField("lng", StringType())])

    def __init__(self, users: DataFrame, lookup: Lookup):
        self.users = users
        self.lookup = lookup
        self.tables = {"looked_up": self.COORDS, "snapshot": self.SNAPSHOT}

    def apply(self, store: TableSet, kept: DataFrame, withdrawn: DataFrame | None = None) -> Staged:
        fresh = buyer_coordinates(kept, self.users).join(store.table("looked_up"), ["lat", "lng"], "left_anti")
        asked = store.stage("looked_up", fresh)
        coords = store.spark.read.schema(self.COORDS).parquet(asked)
        found = self.lookup(coords).select(*self.SNAPSHOT.fieldNames())
        return {"looked_up": asked, "snapshot": store.stage("snapshot", found)}, {}

    def result(self, store: TableSet) -> DataFrame:
        needed = buyer_coordinates(current(store, "kept"), self.users)
        return store.table("snapshot").join(needed, ["lat", "lng"], "left_semi").select(*self.SNAPSHOT.fieldNames())


class MonthlyTrend(Consumer):
    """Monthly sales by order date with an event-time watermark and late-line accounting.

    The watermark is the latest sale date seen minus ``delay_days``.  A
    month is closed once its last day is before the watermark.  A line for
    an already closed month is late: it is still added to that month's
    total, and counted in ``late_lines`` and ``late_amount`` so that
    consumers of closed months can see the correction.
    """

    MONTHLY = StructType(
        [
            StructField("month", DateType()),
            StructField("on_time_amount", SUM),
            StructField("late_amount", SUM),
            StructField("sales", LongType()),
            StructField("late_lines", LongType()),
        ]
    )
    WATERMARK = StructType([StructField("watermark", DateType())])
    # Order ids counted as late, to take a withdrawn sale back from where it was counted.
    LATE = StructType([StructField("order_id", LongType())])

    def __init__(self, delay_days: int = 45):
        self.delay_days = delay_days
        self.tables = {"monthly": self.MONTHLY, "watermark": self.WATERMARK, "late_orders": self.LATE}

    def apply(self, store: TableSet, kept: DataFrame, withdrawn: DataFrame | None = None) -> Staged:
        old = store.table("watermark").agg(F.max("watermark")).first()[0]
        dated = kept.where(F.col("sale_date").isNotNull())
        closed_before = F.lit(old).cast("date")
        late = F.last_day("sale_date") < closed_before if old is not None else F.lit(False)
        dated = dated.withColumn("late", late)
        back = None
        if withdrawn is not None:
            before = store.table("late_orders").distinct().withColumn("late", F.lit(True))
            back = withdrawn.where(F.col("sale_date").isNotNull())
            back = back.join(before, "order_id", "left").withColumn("late", F.coalesce("late", F.lit(False)))
        value = amount() * F.col("sign")
        batch = signed(dated, back).groupBy(month_start("sale_date").alias("month")).agg(
            F.coalesce(F.sum(F.when(~F.col("late"), value)), F.lit(0)).cast(SUM).alias("b_on_time"),
            F.coalesce(F.sum(F.when(F.col("late"), value)), F.lit(0)).cast(SUM).alias("b_late"),
            F.sum("sign").alias("b_sales"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("sign"))), F.lit(0)).alias("b_late_lines"),
        )
        zero = F.lit(0).cast(SUM)
        merged = store.table("monthly").join(batch, "month", "full_outer").select(
            "month",
            (F.coalesce("on_time_amount", zero) + F.coalesce("b_on_time", zero)).cast(SUM).alias("on_time_amount"),
            (F.coalesce("late_amount", zero) + F.coalesce("b_late", zero)).cast(SUM).alias("late_amount"),
            (F.coalesce("sales", F.lit(0)) + F.coalesce("b_sales", F.lit(0))).alias("sales"),
            (F.coalesce("late_lines", F.lit(0)) + F.coalesce("b_late_lines", F.lit(0))).alias("late_lines"),
        ).where("sales > 0")
        # A mistyped date in the future must not close every month before it.
        arrived = F.least("sale_date", utc_date("ingested_at"))
        newest = dated.agg(F.date_sub(F.max(arrived), self.delay_days)).first()[0]
        candidates = [d for d in (old, newest) if d is not None]
        mark = store.spark.createDataFrame([(max(candidates) if candidates else None,)], self.WATERMARK)
        lates = dated.where("late").select("order_id")
        if back is not None:
            lates = store.table("late_orders").join(withdrawn, "order_id", "left_anti").union(lates)
        staged = {"late_orders": store.stage("late_orders", lates)}
        replaced = {"monthly": store.stage("monthly", merged), "watermark": store.stage("watermark", mark)}
        return (staged, replaced) if back is None else ({}, replaced | staged)

    @staticmethod
    def result(store: TableSet) -> DataFrame:
        mark = store.table("watermark").agg(F.max("watermark")).first()[0]
        closed = F.last_day("month") < F.lit(mark).cast("date") if mark is not None else F.lit(False)
        return store.table("monthly").select(
            "month",
            (F.col("on_time_amount") + F.col("late_amount")).cast("double").alias("sales_amount"),
            F.col("on_time_amount").cast("double").alias("on_time_amount"),
            F.col("late_amount").cast("double").alias("late_amount"),
            "sales",
            "late_lines",
            closed.cast(BooleanType()).alias("closed"),
        )


class SalesStream:
    """The exactly-once landing-lines stream job rooted at ``root``.

    With ``compact_every`` the tables that grow by a folder per batch are
    compacted after every that many micro-batches and the manifest is
    snapshotted.
    """

    def __init__(
        self, spark: SparkSession, root: str, consumers: Sequence[Consumer] = (), compact_every: int | None = None
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.root = root.rstrip("/")
        self.consumers = list(consumers)
        tables = {
            "kept": schemas.SALES_FEED,
            "sales": CLEAN_SALES,
            "quarantine": QUARANTINE,
            "files": FILES,
            "withdrawn": WITHDRAWN,
        }
        for c in self.consumers:
            tables.update({k: v for k, v in c.tables.items()})
        self.store = TableSet(spark, f"{self.root}/tables", tables)
        self.checkpoint = f"{self.root}/checkpoint"
        self._last_batch_time = None

    def stage_first_lines(self, touched: DataFrame) -> str:
        """Store the first lines that arrived in this micro-batch, from the emitted aggregate rows.

        They are written in the one run of the batch's plan, as every run would
        update the state again.  Beside each line stand its sale date, the
        batch's time, and whether its order id had another first line before.
        """
        fresh = touched.where(F.col("first.seen_at") == F.col("touched")).select(
            "order_id",
            *[F.col(f"first.{c}").alias(c) for c in schemas.SALES_FEED.fieldNames() if c != "order_id"],
            F.col("touched").alias("seen_at"),
            (F.col("known_since") < F.col("touched")).alias("changed"),
        )
        path = self.store.stage("kept", sales.with_sale_date(fresh.select(*STAGED_LINES.fieldNames()[:-1])))
        lines = self.spark.read.schema(STAGED_LINES).parquet(path)
        batch_time = lines.agg(F.max("seen_at")).first()[0]
        if batch_time is None:
            return path
        if self._last_batch_time is not None and batch_time <= self._last_batch_time:
            # Two micro-batches with one timestamp cannot be told apart by the
            # marker; compare with the stored lines for this batch.
            stored = current(self.store, "kept").select("order_id", F.struct(*FILE_ORDER).alias("stored"))
            lines = lines.join(stored, "order_id", "left").where(~F.struct(*FILE_ORDER).eqNullSafe(F.col("stored")))
            lines = lines.withColumn("changed", F.col("stored").isNotNull())
            path = self.store.stage("kept", lines.select(*STAGED_LINES.fieldNames()))
        self._last_batch_time = batch_time
        return path

    def process(self, touched: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of emitted first lines (the ``foreachBatch`` function)."""
        last = self.store.last_tag()
        if last is not None and batch_id <= last:
            return
        store = self.store
        kept_path = self.stage_first_lines(touched)
        lines = self.spark.read.schema(STAGED_LINES).parquet(kept_path)
        changed = lines.where("changed").select("order_id")
        kept = lines.drop("seen_at", "changed")
        clean, quarantine = sales.split_by_date(kept)
        appended = {
            "kept": kept_path,
            "sales": store.stage("sales", clean),
            "quarantine": store.stage("quarantine", quarantine),
            "files": store.stage("files", kept.select("source_file").distinct()),
        }
        replaced: dict[str, str] = {}
        withdrawn = None
        if not changed.isEmpty():
            withdrawn = sales.with_sale_date(current(store, "kept").join(changed, "order_id", "left_semi"))
            appended["withdrawn"] = store.stage("withdrawn", withdrawn.select(*WITHDRAWN.fieldNames()))
        for consumer in self.consumers:
            more_appended, more_replaced = consumer.apply(store, kept, withdrawn)
            appended.update(more_appended)
            replaced.update(more_replaced)
        store.publish(appended=appended, replaced=replaced, tag=batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Write every table that grows by a folder per batch as one, without withdrawn lines."""
        store, grown = self.store, {name for name, folders in self.store.state()[1].items() if len(folders) > 1}
        lines = {name for name, schema in store.tables.items() if {"order_id", *FILE_ORDER} <= set(schema.fieldNames())}
        if store.state()[1].get("withdrawn"):
            grown |= lines
        rows = {name: current(store, name) if name in lines else store.table(name) for name in grown - {"withdrawn"}}
        replaced = {name: store.stage(name, table) for name, table in rows.items()}
        if "withdrawn" in grown:
            replaced["withdrawn"] = store.stage("withdrawn", store.spark.createDataFrame([], WITHDRAWN))
        store.publish(replaced=replaced)
        store.snapshot()

    def run(self, stream: DataFrame, until_caught_up: bool = True) -> StreamingQuery:
        """Start the job on ``stream``; with ``until_caught_up`` it stops once all input is processed."""
        writer = (
            first_lines(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        # A query keeps the settings it starts with; those that the session chose itself stay.
        conf = self.spark.conf
        before = {name: conf.get(name, None) for name in STATE_SETTINGS}
        if (before[STATE_STORE] or "").endswith(".HDFSBackedStateStoreProvider"):  # the default, which holds all state in memory
            conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
        for name, value in before.items():
            if value is None:
                conf.set(name, RECOMMENDED_CONF[name])
        try:
            return writer.start()
        finally:
            for name, value in before.items():
                conf.unset(name) if value is None else conf.set(name, value)

    def clean_sales(self) -> DataFrame:
        """The clean sales table: one row per kept order id with a readable date."""
        return current(self.store, "sales")

    def quarantined(self) -> DataFrame:
        return current(self.store, "quarantine")
