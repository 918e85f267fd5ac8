"""SparkSession creation and default configuration for this library's workloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Envelopes compress about 30x, so even a small file is worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which a wide table's casts would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let AQE coalesce a small cached batch instead of spreading it over every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Concurrent writers avoid sorting full records by output partition before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state grows with the number of keys, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional settings for sessions created by this library.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, Spark averages block sizes above 2,000 partitions, which hides join skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the call site of every expression slows down plans that are rebuilt per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single batch across several tables generates more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "500",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` and a shuffle partition count based on the cores, unless already set."""
    cores = spark.sparkContext.defaultParallelism
    partitions = cores if is_local(spark) else max(200, 3 * cores)
    for key, value in {
        **DEFAULTS,
        "spark.sql.shuffle.partitions": str(partitions),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rowtide").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())
