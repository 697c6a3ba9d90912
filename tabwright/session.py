"""Session settings and the shared folders jobs write to.

Jobs that store results (new table versions, quarantines, report archives,
stream checkpoints) write below a *store root*.  On a cluster this must be a
shared file system, so it is taken from the session:

1. ``tabwright.store.dir`` when set, else
2. ``<spark.sql.warehouse.dir>/tabwright``.

Lineage is cut with reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``; only when that is unset do we pick a
folder below the store root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "tabwright.store.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tabwright", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (de-duplication ids, window counts, group sums) kept in
        # RocksDB on local disk rather than on the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def store_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep the tables they write."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tabwright"


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])


def fresh_run_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a stateful job (archives, stream checkpoints)."""
    return store_path(spark, "runs", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    target = configured or store_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
