"""Size-based broadcast and partitioning decisions. Sizes are exact for stored tables and estimated otherwise."""

from pyspark.sql import Column, DataFrame

from feedworks.session import broadcast_threshold, bytes_per_task, shuffle_partitions

# A stored file listing of this size covers tens of thousands of files.
_LISTING_BYTES_PER_TASK = 256 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the table is no larger than ``spark.sql.autoBroadcastJoinThreshold``. An unknown size is larger."""
    return _size_in_bytes(df) <= broadcast_threshold(df.sparkSession)


def fills_all_cores(df: DataFrame) -> bool:
    """Return whether scanning ``df`` produces at least one task per core."""
    spark = df.sparkSession
    return _size_in_bytes(df) >= spark.sparkContext.defaultParallelism * bytes_per_task(
        spark
    )


def repartition_for_file_io(files: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a file listing to parallelise slow per-file I/O, which Spark would pack into very few tasks."""
    spark = files.sparkSession
    num_partitions = min(
        _size_in_bytes(files) // _LISTING_BYTES_PER_TASK, shuffle_partitions(spark)
    )
    return files.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
