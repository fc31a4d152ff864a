"""Saved user documents to the current document per user id.

A user id can have several saved documents; a later one (by
``(fetched_at, source_file, line_no)``) replaces an earlier one.  Text is
never trimmed, re-cased or normalized here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions import decimal_text_to_double
from tillflow.operators import keep_last
from tillflow.sources import read_user_responses

DOC_ORDER = ["fetched_at", "source_file", "line_no"]
DOC_FIELDS = schemas.USER.fieldNames()


def current_users(docs: DataFrame) -> DataFrame:
    """One row per user id: its latest document, with all its columns."""
    return keep_last(docs, "id", DOC_ORDER)


def user_directory_ingest(docs: DataFrame) -> DataFrame:
    """The users table: the current document per id without its file columns."""
    return current_users(docs).select(*DOC_FIELDS, "fetched_at")


def ingest_responses(spark: SparkSession, responses: str, out: str) -> DataFrame:
    """Write the users table and the list of broken responses to new folders below ``out``.

    Of an id's documents the last by file and position counts.  Returns the users table.
    """
    found, broken = read_user_responses(spark, responses)
    broken.write.parquet(f"{out}/broken_responses")
    known = keep_last(found.where(F.col("id").isNotNull()), "id", ["source_file", "position"])
    known.write.parquet(f"{out}/users")
    return spark.read.schema(known.schema).parquet(f"{out}/users")


def user_coordinates(docs: DataFrame) -> DataFrame:
    """Each current user's coordinates as request text and as numbers (null when not a number)."""
    geo = F.col("address.geo")
    return current_users(docs).select(
        "id",
        geo.getField("lat").alias("lat"),
        geo.getField("lng").alias("lng"),
        decimal_text_to_double(geo.getField("lat")).alias("lat_value"),
        decimal_text_to_double(geo.getField("lng")).alias("lng_value"),
    )


HISTORY_COLUMNS = [
    "id",
    "version",
    "name",
    "email",
    "city",
    "lat",
    "lng",
    "company_name",
    "valid_from",
    "valid_to",
    "is_current",
]


def _versions(docs: DataFrame) -> DataFrame:
    """Document rows as history rows, keeping their file position for later merges."""
    return docs.select(
        "id",
        "name",
        "email",
        F.col("address.city").alias("city"),
        F.col("address.geo.lat").alias("lat"),
        F.col("address.geo.lng").alias("lng"),
        F.col("company.name").alias("company_name"),
        F.col("fetched_at").alias("valid_from"),
        "source_file",
        "line_no",
    )


def customer_history(docs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge user documents into a versioned customer history (type-2 dimension).

    ``stored`` is an earlier output of this function (it keeps
    ``source_file`` and ``line_no`` so that versions can be re-ordered).
    Ids without new documents keep their stored rows untouched; for the
    others, stored and new versions are merged, repeats of a document are
    dropped, and versions, validity intervals and the current flag are
    recomputed.  Result columns: :data:`HISTORY_COLUMNS` plus the two
    position columns.
    """
    fresh = _versions(docs)
    if stored is None:
        merged = fresh
        untouched = None
    else:
        touched = fresh.select("id").distinct()
        untouched = stored.join(touched, "id", "left_anti")
        merged = stored.join(touched, "id", "left_semi").select(*fresh.columns).unionByName(fresh)
        merged = merged.dropDuplicates(["id", "valid_from", "source_file", "line_no"])
    order = Window.partitionBy("id").orderBy("valid_from", "source_file", "line_no")
    versioned = merged.select(
        "id",
        F.row_number().over(order).cast("int").alias("version"),
        "name",
        "email",
        "city",
        "lat",
        "lng",
        "company_name",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("valid_from").over(order).isNull().alias("is_current"),
        "source_file",
        "line_no",
    )
    return versioned if untouched is None else untouched.unionByName(versioned)


# Reference SQL (DuckDB) for the user-document plans.
CURRENT_USERS_SQL = """current_users AS (
  SELECT * FROM user_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, source_file DESC, line_no DESC) = 1
)"""

USER_DIRECTORY_INGEST_SQL = f"""WITH {CURRENT_USERS_SQL}
SELECT id, name, username, email, address, phone, website, company, fetched_at FROM current_users"""

_DECIMAL_TEXT_SQL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"

USER_COORDINATES_SQL = f"""WITH {CURRENT_USERS_SQL}
SELECT id, address.geo.lat AS lat, address.geo.lng AS lng,
       CASE WHEN regexp_matches(trim(address.geo.lat), {_DECIMAL_TEXT_SQL})
            THEN CAST(trim(address.geo.lat) AS DOUBLE) END AS lat_value,
       CASE WHEN regexp_matches(trim(address.geo.lng), {_DECIMAL_TEXT_SQL})
            THEN CAST(trim(address.geo.lng) AS DOUBLE) END AS lng_value
FROM current_users"""

CUSTOMER_SCD_HISTORY_SQL = """SELECT id,
  CAST(row_number() OVER w AS INTEGER) AS version, name, email, address.city AS city,
  address.geo.lat AS lat, address.geo.lng AS lng, company.name AS company_name,
  fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM user_docs
WINDOW w AS (PARTITION BY id ORDER BY fetched_at, source_file, line_no)"""
