"""A SparkSession configured for the audit jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "levyaudit", **conf: str) -> SparkSession:
    """Session with AQE (coalescing, skew joins), UTC time, the UI off, and
    RocksDB as the streaming state store, so keyed stream state (seen line
    ids) spills to local disk and checkpoints incrementally instead of living
    in executor heap.

    Extra ``conf`` entries are passed through; ``spark.checkpoint.dir`` should
    name a folder shared by the cluster (the running-total operator needs it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
