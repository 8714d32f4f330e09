"""Small-file compaction, verified with row counts and checksums."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks import storage
from feedworks.functions.text import named
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin
from feedworks.sinks.archives import ArchiveConflict

ROWS_PER_FILE = 5_000_000


def write_compacted(
    df: DataFrame, target: str, partition_by: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact stored rows into a few large files in a new folder, partitioned by ``partition_by``.

    Large partitions are split across tasks. The target is committed only after its row counts and checksums match
    the source's. An existing target is left as is if it matches; otherwise :class:`ArchiveConflict` is raised.
    """
    spark = df.sparkSession
    columns = list(map(named, df.columns))
    expected = pin(_checksums(df, partition_by))

    def verify(folder: str) -> None:
        actual = _checksums(
            spark.read.schema(df.schema).parquet(folder).select(*columns), partition_by
        )
        if (
            not actual.unionByName(expected)
            .groupBy(*expected.columns)
            .count()
            .filter("count != 2")
            .isEmpty()
        ):
            raise ArchiveConflict(f"{folder} does not hold the same rows as its source")

    def write_and_verify(folder: str) -> None:
        file_counts = expected.select(
            "_part", F.ceil(F.col("_rows") / rows_per_file).alias("_files")
        )
        with_file_counts = enrich(
            df.withColumn("_part", F.struct(partition_by)), file_counts, ["_part"]
        )
        salted = with_file_counts.withColumn(
            "_file", F.pmod(F.monotonically_increasing_id(), F.col("_files"))
        )
        writer = (
            salted.repartition(partition_by, "_file")
            .select(*columns)
            .write.partitionBy(partition_by)
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        verify(folder)

    if storage.exists(spark, target):
        verify(target)
    else:
        storage.commit_folder(spark, target, write_and_verify)


def _checksums(df: DataFrame, partition_by: str) -> DataFrame:
    """Compute a row count and checksum per partition. The key is wrapped in a struct so joins on it are null-safe."""
    columns = list(map(named, df.columns))
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    by_partition = df.groupBy(F.struct(partition_by).alias("_part"))
    return by_partition.agg(
        F.count("*").alias("_rows"), F.sum(row_hash).alias("_checksum")
    )
