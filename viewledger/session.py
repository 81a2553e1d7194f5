"""Spark session settings."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Naive timestamps are treated as UTC throughout the library.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split skewed join partitions and large output partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

LOCAL_MODE_SETTINGS = {
    # Compressed JSON expands 10x, so even small inputs are worth parallelizing across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing local files on the driver is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Snapshots compress 10x or more, so sorting a partition of Spark's default size would spill to disk.
MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}

# Favor throughput over short GC pauses for batch jobs. Huge pages are ignored where unavailable.
BATCH_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with executors in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness and skew handling. In local mode, also tune unset options."""
    settings = dict(REQUIRED_SETTINGS)
    if is_local(spark):
        local_defaults = LOCAL_MODE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        settings |= {
            key: spark.conf.get(key, value) for key, value in local_defaults.items()
        }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def cap_partition_sizes(spark: SparkSession) -> SparkSession:
    """Cap compressed partition sizes so that tasks can sort in memory. Lower settings are left unchanged."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, max_bytes in MAX_TASK_BYTES.items():
        if parse_bytes(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)
    return spark


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode Spark session. On a cluster, pass your own session to `configure`."""
    startup_settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": f"{BATCH_JVM_OPTIONS} -Xms{memory}",
        "spark.sql.codegen.cache.maxEntries": "4096",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("viewledger")
    spark = builder.config(map=startup_settings | (settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
