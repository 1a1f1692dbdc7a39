"""Spark session builders tuned for these jobs. Job results do not depend on the session config."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Defaults that can be overridden with `spark-submit --conf`.
_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions (hot wallets or markets) even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No job forces a broadcast. This threshold fits years of daily market rows; above it Spark shuffles.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}

_STARTUP_CONFIG = {
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single table build generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and isolating them slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_LOCAL_JVM_OPTIONS = [
    # Without its native library, Hadoop forks a process for each local file it creates.
    "-Djdk.lang.Process.launchMechanism=vfork",
    # A small young generation reduces the memory footprint of short jobs.
    "-XX:+UseParallelGC -Xmn384m",
    "-XX:ReservedCodeCacheSize=512m",
]

_LOCAL_CONFIG = {
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # File creation dominates small writes, so spread even small datasets across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # By default, every sort and aggregation first zeroes up to 64 MB, regardless of row count.
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master and resources from `spark-submit`."""
    return _create_session({})


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session for development and tests."""
    resource_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _create_session(_LOCAL_CONFIG | resource_config)


def _create_session(options: dict[str, str]) -> SparkSession:
    spark = (
        SparkSession.builder.appName("lendlake")
        .config(map=_STARTUP_CONFIG | options)
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in _TUNING_CONFIG.items():
        spark.conf.set(key, submitted_conf.get(key, value))
    return spark
