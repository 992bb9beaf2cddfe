"""SparkSession factory and default configuration for tenderlens jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can be set only at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column call makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults, applied unless set by the cluster or ``spark-submit``. None affects results.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML and text compress well in a shuffle but are expensive to process, so keep tasks small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tenderlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
