"""Spark session settings for fleet-wide runs.

The reports are plain DataFrame plans; these settings are what lets the
same plans run over a large fleet: adaptive execution (runtime broadcast
decisions with a sort-merge fallback, partition coalescing, skewed partition
splitting), UTC time (telemetry timestamps carry no zone), partition sizes
that fit executor memory, and a RocksDB state store for the streams whose
state grows with history.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def fleet_conf(total_cores: int | None = None, partition_mb: int = 256) -> dict[str, str]:
    """Recommended settings. ``total_cores`` sizes the initial shuffle
    partitions (three per core); adaptive execution then coalesces them to
    about ``partition_mb`` each and splits skewed ones."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.parquet.filterPushdown": "true",
    }
    if total_cores:
        conf["spark.sql.shuffle.partitions"] = str(3 * total_cores)
    return conf


def build_session(app_name: str = "fleetlens", total_cores: int | None = None, **extra: str) -> SparkSession:
    """A session with ``fleet_conf`` applied (``extra`` entries win)."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**fleet_conf(total_cores), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
