"""SparkSession builder with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # AQE splits join partitions skewed by hot customer, product and invoice keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state can outgrow the heap, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid recompilation: a report run generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `DEFAULT_SPARK_CONF`, overridden by `extra_conf`.

    If `master` is omitted, it is left to `spark-submit`.
    """
    builder = SparkSession.builder.appName("tallymart").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
