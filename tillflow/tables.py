"""Sets of Parquet tables that change together, through a manifest.

Plain Parquet folders have no atomic multi-table commit.  A table set
keeps, for each of its tables, the list of data folders that make up the
table, in a manifest log.  Writers put new rows in fresh, unpublished
folders (:meth:`TableSet.stage`) and then publish one manifest version
(:meth:`TableSet.publish`) that appends folders to tables or replaces a
table's folders.  Each version is a single small Parquet file written in
one task, so it appears completely or not at all; readers replay the log
up to its highest version.  A writer that stops before publishing leaves
the previous state untouched, and published folders are never modified.
Other outputs, such as CSV folders, can be published in the same version under
names of their own; a later version replaces them and :meth:`TableSet.location`
tells where the current one lies.
A version can carry a ``tag`` (such as a stream's batch id) so that a
replayed batch can see that it was already published.  One writer at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = "version BIGINT, table_name STRING, path STRING, action STRING, tag BIGINT"


class TableSet:
    """Tables named in ``tables`` (name to schema) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables)
        self.manifest = f"{self.root}/_manifest"
        self._entries: list | None = None
        self._last_tag: int | None = None

    def _log(self) -> list:
        """The manifest rows from the latest snapshot on, read once per published version.

        With one writer at a time, the log can only change through this
        object, so it is re-read only after :meth:`publish` or :meth:`create`.
        Only rows from the latest snapshot version on reach the driver; the
        snapshot and the largest tag are found by aggregates in Spark.
        """
        if self._entries is None:
            try:
                log = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
                head = log.agg(
                    F.max(F.when(F.col("action") == "snapshot", F.col("version"))).alias("snap"),
                    F.max("tag").alias("tag"),
                ).first()
                since = head["snap"] or 0
                self._entries = log.where(F.col("version") >= since).collect()
                self._last_tag = head["tag"]
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._entries, self._last_tag = [], None
        return self._entries

    def refresh(self) -> None:
        """Forget the cached manifest, e.g. after another writer published."""
        self._entries = None

    def state(self) -> tuple[int, dict[str, list[str]]]:
        """The latest version and each table's current folders (metadata only)."""
        entries = sorted(self._log(), key=lambda r: (r["version"], r["action"] != "snapshot", r["table_name"]))
        folders: dict[str, list[str]] = {}
        version = 0
        snapshot_version = None
        for row in entries:
            version = max(version, row["version"])
            name = row["table_name"]
            if row["action"] == "snapshot" and snapshot_version != row["version"]:
                snapshot_version = row["version"]
                folders = {}
            if row["action"] == "replace":
                folders[name] = []
            folders.setdefault(name, [])
            if row["path"]:
                folders[name].append(row["path"])
        return version, folders

    def last_tag(self) -> int | None:
        """The largest tag published so far, or None."""
        self._log()
        return self._last_tag

    def exists(self) -> bool:
        return self.state()[0] > 0

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The published rows of ``name`` (read with ``schema`` or the table's own)."""
        return self.rows(name, self.state()[1].get(name, []), schema)

    def rows(self, name: str, paths: list[str], schema: StructType | None = None) -> DataFrame:
        """The rows of ``name`` in some of its folders."""
        schema = schema or self.tables[name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def location(self, name: str) -> str:
        """The folder of a table or other output that consists of one."""
        (path,) = self.state()[1][name]
        return path

    def row_counts(self) -> DataFrame:
        """``(table_name, row_count)`` for every table of the set."""
        parts = [
            self.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name in self.tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def stage(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` as a new, unpublished folder of table ``name``; returns its path."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def publish(
        self,
        appended: Mapping[str, str] | None = None,
        replaced: Mapping[str, str] | None = None,
        tag: int | None = None,
    ) -> int:
        """Publish staged folders as one new version; returns it."""
        version = self.state()[0] + 1
        rows = [(version, name, path, "append", tag) for name, path in (appended or {}).items()]
        rows += [(version, name, path, "replace", tag) for name, path in (replaced or {}).items()]
        if not rows:
            rows = [(version, next(iter(self.tables)), None, "append", tag)]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        self.refresh()
        return version

    def snapshot(self) -> int:
        """Publish the current folders of every table as one snapshot version.

        Readers start from the latest snapshot, so the part of the manifest
        that reaches the driver stays as small as the current table set,
        however many versions were published before.
        """
        version, folders = self.state()
        new = version + 1
        names = [*self.tables, *(name for name in folders if name not in self.tables)]
        rows = [(new, name, path, "snapshot", None) for name in names for path in (folders.get(name) or [None])]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        self.refresh()
        return new

    def compact(self, name: str, files: int | None = None, schema: StructType | None = None) -> int:
        """Rewrite table ``name`` as one folder of ``files`` files and publish it as a replace.

        Streams add a folder per micro-batch; compacting keeps listings and
        scans cheap.  The rows are unchanged, and the replaced folders stay
        on disk (readers of older versions may still use them).  ``schema``
        names stored columns beyond the table's own.
        """
        rows = self.table(name, schema)
        if files:
            rows = rows.repartition(files)
        return self.publish(replaced={name: self.stage(name, rows)})

    def create(self, seed: Mapping[str, str] | None = None) -> None:
        """Create the tables when the set has none; an existing set is left untouched.

        ``seed`` names existing Parquet folders that hold a table's first rows.
        """
        if self.exists():
            return
        rows = {name: None for name in self.tables}
        rows.update(seed or {})
        version_rows = [(1, name, path, "replace", None) for name, path in rows.items()]
        self.spark.createDataFrame(version_rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        self.refresh()
