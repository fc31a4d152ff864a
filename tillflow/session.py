"""Session settings and the shared work area.

The work area is where jobs write the tables they publish and where
lineage is cut.  It lives under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session may go without: it gets a
folder under the SQL warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a retail batch job wants on any cluster: adaptive execution to
# coalesce small shuffle partitions, split skewed join partitions (one
# customer may own a large share of all sales) and turn joins with a small
# side into broadcasts at run time (Spark checks the measured size against
# the broadcast threshold first), a UTC session clock, and no web UI.
# Size ``spark.sql.shuffle.partitions`` to the largest shuffle (about its
# input bytes / 200 MB); adaptive execution merges the partitions that
# smaller stages do not need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the first line of every order id) kept on local disk
    # by RocksDB and checkpointed, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One cache per executor for all of its state.  The default of 8 MB per
    # partition can't hold the filters that tell new keys from stored ones once
    # there are millions, and every line would read them from disk again.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the stored keys would look each one up a second time.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "tillflow", **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_area(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of the job ``name``.

    Each call returns a fresh path, so concurrent or repeated runs never
    overwrite each other and nothing has to be cleaned up before a run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/tillflow/{name}/{uuid.uuid4().hex}"
