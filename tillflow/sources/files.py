"""File sources: landing sales lines, user documents, weather lookups.

The landing tables are Parquet folders named after the table.  Raw drops
(headed sales CSV files, JSON Lines user documents) are read with the same
column names, and the provenance columns that fix "file order"
(``source_file``, ``line_no``, ``ingested_at``) are derived on the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillflow import schemas


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landing sales lines: one row per CSV data line received."""
    return _read(spark, folder, "sales_feed", schemas.SALES_FEED)


def read_user_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved user documents with the file and line they came from."""
    return _read(spark, folder, "user_docs", schemas.USER_DOCS)


def read_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved weather lookups: request coordinate text, status and raw reply."""
    return _read(spark, folder, "weather_obs", schemas.WEATHER_OBS)


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored warehouse table (``wh_companies``, ``wh_orders``, ...) with its schema."""
    _, schema = schemas.STORED_TABLES[name]
    return _read(spark, folder, name, schema)


def _number_lines(raw: DataFrame, first_line: int) -> DataFrame:
    """Add ``line_no`` to rows read with ``_block`` (split start) and ``_pos``.

    Rows keep their order inside a split and ``monotonically_increasing_id``
    counts up within it, so a row's line is the rows of earlier splits of
    its file plus its place in its own split.  The per-split table has one
    row per input split; Spark decides by its size how to join it.
    """
    per_split = raw.groupBy("source_file", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["source_file", "_block"]).withColumn(
        "line_no", F.col("_offset") + F.col("_pos") - F.col("_first") + first_line
    )


def _with_provenance(df: DataFrame, fields: list[str], time_name: str) -> DataFrame:
    return df.select(
        *fields,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias(time_name),
        F.monotonically_increasing_id().alias("_pos"),
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed sales CSV drops as landing lines.

    Each file is one landing file: ``source_file`` is its path, the arrival
    time is the file's modification time, and ``line_no`` counts all lines
    from the header (line 1), blank ones too.  Malformed values fail the read.
    """
    lines = _number_lines(_with_provenance(spark.read.text(path), ["value"], "ingested_at"), 1)
    sale = F.from_csv("value", schemas.SALES_CSV.toDDL(), {"mode": "FAILFAST"})
    found = lines.where((F.col("line_no") > 1) & (F.trim("value") != "")).withColumn("sale", sale)
    return found.select("sale.*", "source_file", "line_no", "ingested_at").select(*schemas.SALES_FEED.fieldNames())


def read_users_json(spark: SparkSession, path: str, arrays: bool = False) -> DataFrame:
    """Saved user-directory responses: JSON Lines, or with ``arrays`` one JSON array per file.

    ``source_file`` is the response file, ``fetched_at`` its modification
    time, and ``line_no`` the 1-based place of the document in it.  An array
    may run over any number of lines, and its file is read by one task.
    Unreadable JSON fails the read rather than giving empty documents.
    """
    reader = spark.read.schema(schemas.USER).option("mode", "FAILFAST").option("multiLine", arrays)
    raw = _with_provenance(reader.json(path), schemas.USER.fieldNames(), "fetched_at")
    return _number_lines(raw, 1).select(*schemas.USER_DOCS.fieldNames())


def read_user_responses(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """User-directory responses below ``path``, each file one JSON array, as ``(documents, broken)``.

    ``documents`` has the fields of a user document with ``source_file``, the
    file's place below ``path``, and ``position``, its 1-based place in the
    array.  A file that isn't one complete JSON array, such as a response cut
    off on its way, supplies no document at all; ``broken`` lists its name and
    size (empty files have no text and aren't listed).  A response is read by one task, layout and field order don't matter.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    root = path.rstrip("/").split(":", 1)[-1]
    below = F.expr("substring(path, locate(root, path) + length(root) + 1)")
    files = files.select("value", F.col("_metadata.file_path").alias("path"), F.lit(root).alias("root"))
    files = files.select("value", below.alias("source_file"))
    # Inside brackets of its own the text must be exactly one value, and that an array.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    whole = F.coalesce(alone & F.json_array_length("value").isNotNull(), F.lit(False))
    documents = F.from_json("value", ArrayType(schemas.USER))
    found = files.where(whole).select("source_file", F.posexplode(documents).alias("at", "document"))
    found = found.where("document IS NOT NULL").select(
        "document.*", "source_file", (F.col("at") + 1).cast("long").alias("position")
    )
    return found, files.where(~whole).select("source_file", F.octet_length("value").cast("long").alias("n_bytes"))
