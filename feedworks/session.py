"""SparkSession defaults and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, so a filter on time would have to read every file.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SKEWED_KEY_ROWS = "spark.feedworks.heavyKeyRows"
FINAL_GRAPH_EDGES = "spark.feedworks.finalGraphEdges"
CELL_CAPACITY = "spark.feedworks.cellCapacity"

# These thresholds select between exact execution strategies and never affect results.
_DEFAULT_LIMITS = {
    SKEWED_KEY_ROWS: 50_000,
    FINAL_GRAPH_EDGES: 200_000,
    CELL_CAPACITY: 64,
}

# How long a stream tracks processed file names, e.g. "30d". Unlimited if unset. New files with an older modification
# time are ignored, so set this only when modification times reflect when files land.
MAX_FILE_AGE = "spark.feedworks.maxFileAge"

# Whether batch loads include hidden files. Requires a file system that Arrow can access from the executors.
READ_HIDDEN_FILES = "spark.feedworks.readHiddenFiles"


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit(spark: SparkSession, key: str) -> int:
    """Return the configured value of a library threshold, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes. A negative value means it is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with tasks as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply ``settings`` and restore the original values on exit. Streams started in the block keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for reading small files, leaving explicitly configured settings unchanged.

    By default, Spark runs one listing task per file in a micro-batch and reads at most 32 files per task regardless
    of how small they are, which in turn produces small output files.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 256 * 1024,
    }
    return overridden(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
