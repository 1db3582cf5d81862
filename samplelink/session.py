"""SparkSession factory with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run exceeds the default of 100 codegen cache entries and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries never evict keys, so their state would outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    conf = SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("samplelink").config(map=conf).getOrCreate()
