"""A stored table of enriched sales that follows changes of customer profiles.

Sales are enriched once, when they are added.  When user documents or weather
change, :meth:`EnrichedSalesTable.renew` compares each customer's flat profile with the stored one
and enriches the sales of changed customers only.  Their new rows are added
beside the old ones; a small table of versions per changed customer tells
readers which rows count, so no unchanged sale is ever rewritten.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow import schemas
from tillflow.plans.enrich import ENRICHED_SCHEMA, enrich_sales, profile_fields
from tillflow.tables import TableSet

_SALE_FIELDS = schemas.SALES_CSV.fieldNames()
_PROFILE = [f for f in ENRICHED_SCHEMA.fields if f.name not in _SALE_FIELDS]
_VERSION = StructField("version", LongType())


class EnrichedSalesTable(TableSet):
    """Enriched sales under ``root``, with the profiles they were made from."""

    def __init__(self, spark: SparkSession, root: str):
        profiles = StructType([ENRICHED_SCHEMA["customer_id"], *_PROFILE, _VERSION])
        super().__init__(spark, root, {"sales": StructType([*ENRICHED_SCHEMA.fields, _VERSION]), "profiles": profiles})
        self.create()

    def _latest(self) -> DataFrame:
        """The version of the profile that counts, for customers whose profile ever changed."""
        return self.table("profiles").groupBy("customer_id").agg(F.max("version").alias("latest"))

    def profiles(self) -> DataFrame:
        """The flat profile of every customer."""
        rows = self.table("profiles").join(self._latest(), "customer_id")
        return rows.where("version = latest").drop("version", "latest")

    def sales(self) -> DataFrame:
        """Every sale once, with its customer's latest profile."""
        changed = self._latest().where("latest > 0")
        rows = self.table("sales").join(changed, "customer_id", "left")
        return rows.where("latest IS NULL OR version = latest").select(*ENRICHED_SCHEMA.fieldNames())

    def start(self, kept: DataFrame, profiles: DataFrame) -> None:
        """Fill the empty table: ``kept`` sales with ``profiles`` from ``customer_profiles``."""
        first = F.lit(0).cast("long").alias("version")
        self.publish(appended={
            "sales": self.stage("sales", enrich_sales(kept, profiles).select("*", first)),
            "profiles": self.stage("profiles", profiles.select("customer_id", *profile_fields(), first)),
        })

    def renew(self, profiles: DataFrame) -> DataFrame:
        """Bring all sales up to date with ``profiles``; returns the rows that changed.

        Nulls equal nulls and text compares exactly.  Customers missing from
        ``profiles`` keep what they have.
        """
        version = self.state()[0]
        now = profiles.select("customer_id", *profile_fields())
        before = self.profiles().select("customer_id", *(F.col(f.name).alias(f"old_{f.name}") for f in _PROFILE))
        same = reduce(and_, (F.col(f.name).eqNullSafe(F.col(f"old_{f.name}")) for f in _PROFILE))
        changed = now.join(before, "customer_id", "left").where(~same).select(*now.columns)
        staged = self.stage("profiles", changed.withColumn("version", F.lit(version).cast("long")))
        changed = self.spark.read.schema(self.tables["profiles"]).parquet(staged)
        rows = self.sales().select(*_SALE_FIELDS).join(changed, "customer_id")
        written = self.stage("sales", rows.select(*self.tables["sales"].fieldNames()))
        self.publish(appended={"profiles": staged, "sales": written})
        return self.spark.read.schema(ENRICHED_SCHEMA).parquet(written)
