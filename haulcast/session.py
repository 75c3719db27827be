"""SparkSession configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, fixed at launch. A run exceeds Spark's default codegen cache size of 100, and
# capturing the Python call site of every expression costs several JVM calls.
LAUNCH_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or spark-submit.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "haulcast", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `config` overrides the launch options and session defaults."""
    options = {**LAUNCH_OPTIONS, **(config or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
