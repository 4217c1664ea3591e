"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that can be changed on a running session.
RUNTIME_DEFAULTS = {
    # Nearly every key is lowercased, and ICU case mappings can take almost a minute to load on each
    # new executor. The JVM's mappings are equivalent unless its locale is Turkic or Lithuanian.
    "spark.sql.icu.caseMappings.enabled": "false",
    # AQE detects skew by compressed size, and rows that share a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The streams accept arbitrarily late data, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that are read once, when the application starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Even with the UI disabled, Spark retains the last 1,000 plans, jobs and stages on the heap.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loops and batches run the same plans many times, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for each Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "keymend",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override this module's defaults."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**STARTUP_DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return apply_defaults(SparkSession.builder.config(conf=conf).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults for any settings not already configured on the session."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_single_node(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share the local file system."""
    return spark.sparkContext.master.startswith("local")
