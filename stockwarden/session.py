"""Spark session configuration and the shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that results or query plans depend on; every job applies them to the session it is given.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Settings a build applies when writing tables, in any session. Spark's default Parquet timestamp type,
# INT96, is a byte string that requires per-value conversion on every write and read.
STORAGE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Additional settings for sessions created by this library.
RECOMMENDED_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. With isolation on, codegen makes a remote lookup for each unresolved class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even if no listener uses it.
    "spark.sql.ui.explainMode": "simple",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for this library. The launcher sets the master and resources."""
    options = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return configure(
        SparkSession.builder.appName("stockwarden").config(map=options).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # By default Spark launches one listing task per partition directory, which costs more than the listing itself.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach and none takes along."""
    root = spark.conf.get("spark.checkpoint.dir", None) or _fallback_scratch_root(spark)
    return f"{root.rstrip('/')}/stockwarden/{prefix}-{uuid.uuid4().hex}"


def _fallback_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwarden-"))
    return sc.getCheckpointDir()
