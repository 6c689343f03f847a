"""Session helpers: durable scratch locations and fresh catalog namespaces.

Jobs never pick machine-local folders on their own.  Lineage cuts and
streaming progress live under the folder the session names in
``spark.checkpoint.dir`` (shared storage on a cluster).  Only when that
setting is absent, as in a local test session, is a folder under the
session's warehouse used instead.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, falls
    back to ``<warehouse>/_checkpoints`` and sets that on the SparkContext.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        # Spark adds a per-application folder below the configured one.
        return posixpath.dirname(current.rstrip("/"))
    root = posixpath.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder as a URI-style string."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint root."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty database named ``<prefix>_<random>`` and return its name.

    Jobs that publish tables are run inside their own namespace so that reruns
    never collide and no existing table has to be removed.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def local_session(
    master: str = "local[8]",
    *,
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    app_name: str = "partwise",
) -> SparkSession:
    """Build a local session with the settings the jobs are tuned for.

    Adaptive execution stays on (partition coalescing and skew handling),
    the session time zone is UTC and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        # Small local inputs: keep several write tasks instead of coalescing
        # everything into one, and list a few hundred partition folders on
        # the driver rather than with a distributed listing job.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        # Streaming state (deduplication keys, aggregates) off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
