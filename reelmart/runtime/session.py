"""Spark session settings."""

import re

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # JSON allows duplicate keys. Without this, one such document makes its whole file unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of cached micro-batches, so small batches write few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Revenue rows compress to a few bytes each, so half a megabyte justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
}

# Without Hadoop's native library, the default manager spawns a dozen processes per local rename.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Revenue rows are 20x larger in memory than in Parquet, and each task sorts its entire input to
# find the latest versions. A split of this size holds about a million rows.
WAREHOUSE_DEFAULTS = {SPLIT_SIZE_KEY: "8m"}

# Without this, each micro-batch's shuffle files stay on disk until the JVM runs garbage collection.
STREAM_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

MIN_LISTING_TASKS = 8

# Library config keys: maximum input bytes per micro-batch, and bucket count for new tables.
BATCH_BYTES_KEY = "spark.reelmart.batchBytes"
BUCKET_COUNT_KEY = "spark.reelmart.buckets"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime defaults without overriding user settings."""
    # By default, listing a micro-batch takes one task per file, which costs far more than reading
    # small files.
    listing_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    defaults = {
        **RUNTIME_DEFAULTS,
        **(LOCAL_DEFAULTS if spark.sparkContext.master.startswith("local") else {}),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    return set_defaults(spark, defaults)


def configure_warehouse(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults plus the defaults for scanning revenue tables."""
    return set_defaults(configure(spark), WAREHOUSE_DEFAULTS)


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Apply each default whose config key is not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session for warehouse jobs. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Every micro-batch rebuilds and recompiles the same few hundred plan fragments.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def uses_small_splits(spark: SparkSession) -> bool:
    """Return whether the configured file split size is below the warehouse default."""
    return _parse_bytes(spark.conf.get(SPLIT_SIZE_KEY)) < _parse_bytes(
        WAREHOUSE_DEFAULTS[SPLIT_SIZE_KEY]
    )


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table."""
    return int(spark.conf.get(BUCKET_COUNT_KEY, None) or get_shuffle_partitions(spark))


def get_batch_limit_options(
    spark: SparkSession, bytes_per_task: int, min_tasks: int = 1
) -> dict[str, int]:
    """Return file stream options that cap the micro-batch size when processing a backlog."""
    default_bytes = bytes_per_task * max(
        min_tasks, spark.sparkContext.defaultParallelism
    )
    return {
        "maxBytesPerTrigger": int(
            spark.conf.get(BATCH_BYTES_KEY, None) or default_bytes
        )
    }
