"""Buckets of landed files, with listing and reads distributed across the executors."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedworks import scratch, storage
from feedworks.operators.sizing import fills_all_cores, repartition_for_file_io
from feedworks.session import bytes_per_task
from feedworks.sources.objects import ESCAPE_FOLDER, ObjectStore, WorkingObjectStore

# After listing this many entries, a task returns its pending folders to be redistributed across all tasks.
_ENTRIES_PER_TASK = 50_000

# Flush the output batch to the JVM when either limit is reached.
_BATCH_ROWS = 10_000
_BATCH_BYTES = 64 << 20

# Keys that Spark's listing skips, and the subset that are metadata files or in-progress writes.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))"
_INTERNAL_PATH_PATTERN = (
    r"(^|/)(_temporary/|_staging/|_spark_metadata/|\.spark-staging-|\.draft-|_committed_|_started_"
    r"|(_SUCCESS|\.DS_Store|\.[^/]*\.crc)\z)"
)

Record = dict[str, Any]


class Bucket:
    """An object store bucket, or a folder used as one. The library reads and adds objects but never deletes them.

    ``inventory`` is the store's inventory table for the bucket, with the same columns as :meth:`listing`. Provide it
    when an object store has many millions of files in a single folder, which one task would otherwise list at once.
    """

    def __init__(
        self, spark: SparkSession, uri: str, inventory: DataFrame | None = None
    ):
        self.spark = spark
        self._inventory = inventory
        self.objects = ObjectStore(storage.qualify_path(spark, uri))

    @property
    def uri(self) -> str:
        return self.objects.uri

    def key_column(self, path: Column) -> Column:
        """Return the object key for a path relative to the bucket root."""
        return path

    def listing(
        self, prefix: str = "", entries_per_task: int = _ENTRIES_PER_TASK
    ) -> DataFrame:
        """List ``object_key``, ``size_bytes`` and ``modified_at`` of all files whose key starts with ``prefix``.

        Unlike Spark's own listing, this includes empty and hidden files and never collects the result in one process.
        """
        if self._inventory is not None:
            listing_df = self._inventory.select(
                "object_key", "size_bytes", "modified_at"
            )
            return listing_df.filter(F.col("object_key").startswith(prefix))
        store = self.objects

        def walk_folders(records: Iterable[Record]) -> Iterator[Record]:
            folders = deque(record["folder"] for record in records)
            entry_count = 0
            while folders and entry_count < entries_per_task:
                for path, info in store.children(folders.popleft()):
                    entry_count += 1
                    if not info.is_file:
                        if store.may_hold(path, prefix):
                            folders.append(path)
                    elif (key := store.key_of(path)).startswith(prefix):
                        yield {
                            "object_key": key,
                            "size_bytes": info.size,
                            "modified_at": info.mtime,
                        }
            yield from ({"folder": folder} for folder in folders)

        schema = (
            "object_key string, size_bytes bigint, modified_at timestamp, folder string"
        )
        root_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit("").alias("folder")
        )
        listing_df = entries_df = scratch.pin(
            map_records(root_df, walk_folders, schema)
        )
        while not (pending_df := entries_df.select("folder").dropna()).isEmpty():
            entries_df = scratch.pin(
                map_records(
                    repartition_for_file_io(pending_df, "folder"), walk_folders, schema
                )
            )
            listing_df = listing_df.unionByName(entries_df)
        return listing_df.filter(F.isnull("folder")).drop("folder")

    def hidden_files(self) -> DataFrame | None:
        """List data files that Spark skips due to a hidden file or folder name, or return None if there are none."""
        key = F.col("object_key")
        hidden_df = self.listing().filter(
            key.rlike(_HIDDEN_PATH_PATTERN) & ~key.rlike(_INTERNAL_PATH_PATTERN)
        )
        return None if hidden_df.isEmpty() else hidden_df

    def describe(self, keys_df: DataFrame) -> DataFrame:
        """Add ``size_bytes`` and ``modified_at`` to each row whose ``object_key`` exists, and drop the rest."""
        store = self.objects

        def add_metadata(records: Iterable[Record]) -> Iterator[Record]:
            for record in records:
                if info := store.info(record["object_key"]):
                    yield {**record, "size_bytes": info.size, "modified_at": info.mtime}

        return _with_columns(
            repartition_for_file_io(keys_df, "object_key"),
            add_metadata,
            "size_bytes bigint, modified_at timestamp",
        )

    def current(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the key of the latest version of the object in ``key_col``, or null if it is missing."""
        store = self.objects

        def add_latest_key(records: Iterable[Record]) -> Iterator[Record]:
            for record in records:
                version = store.versions(record[key_col])
                yield {
                    **record,
                    output_col: (
                        store.version_key(record[key_col], version) if version else None
                    ),
                }

        return _with_columns(
            repartition_for_file_io(df, key_col), add_latest_key, f"{output_col} string"
        )

    def fetch(self, files_df: DataFrame, key_col: str = "object_key") -> DataFrame:
        """Add each file's full ``content``, decompressing it if needed."""
        store = self.objects

        def read_content(records: Iterable[Record]) -> Iterator[Record]:
            return (
                {
                    **record,
                    "content": b"".join(store.read(record[key_col], decompress=True)),
                }
                for record in records
            )

        return _with_columns(
            repartition_for_file_io(files_df, key_col), read_content, "content binary"
        )

    def line_blocks(
        self, files_df: DataFrame, key_col: str = "object_key"
    ) -> DataFrame:
        """Return one row per block of complete lines, using ``size_bytes`` to split large files across tasks.

        Each block has its ``content``, its byte offset as ``position``, and an ``opens_file`` flag that is true when
        no non-blank line precedes it.
        """
        store = self.objects
        split_size = bytes_per_task(self.spark)

        def read_splits(splits: Iterable[Record]) -> Iterator[Record]:
            for split in splits:
                for position, is_file_start, content in store.line_blocks(
                    split[key_col], split["start"], split["start"] + split_size
                ):
                    yield {
                        **split,
                        "position": position,
                        "opens_file": is_file_start,
                        "content": content,
                    }

        start_offsets = F.explode(
            F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_size))
        )
        splits_df = repartition_for_file_io(
            files_df.filter(F.col("size_bytes") > 0).withColumn("start", start_offsets),
            key_col,
            "start",
        )
        return _with_columns(
            splits_df,
            read_splits,
            "position bigint, opens_file boolean, content binary",
        ).drop("start")

    def with_digests(self, listing_df: DataFrame) -> DataFrame:
        """Add the SHA-256 ``digest`` of each listed file. Files are hashed in chunks, so they can be any size."""
        store = self.objects

        def add_digest(records: Iterable[Record]) -> Iterator[Record]:
            return (
                {**record, "digest": store.digest(record["object_key"])}
                for record in records
            )

        return _with_columns(
            repartition_for_file_io(listing_df, "object_key"),
            add_digest,
            "digest binary",
        )


class WorkingBucket(Bucket):
    """A new, empty bucket in the scratch area. It only contains objects from this run, so jobs may delete them."""

    def __init__(self, spark: SparkSession):
        folder = scratch.new_folder(spark, "bucket")
        storage.make_folder(spark, folder)
        super().__init__(spark, folder)
        self.objects = WorkingObjectStore(self.uri)

    def key_column(self, path: Column) -> Column:
        decoded_key = F.unhex(F.translate(path, f"{ESCAPE_FOLDER}/", "")).cast("string")
        return F.when(path.startswith(f"{ESCAPE_FOLDER}/"), decoded_key).otherwise(path)

    def hidden_files(self) -> None:
        """Return None: hidden keys are stored under escaped paths, so Spark's readers see every file."""

    def put(self, files_df: DataFrame) -> "WorkingBucket":
        """Store each row's ``content`` under its ``object_key``."""
        store = self.objects

        def write_objects(records: Iterable[Record]) -> Iterator[Record]:
            for record in records:
                store.put(record["object_key"], record["content"])
            yield from ()

        files_df = files_df.select("object_key", "content")
        if not fills_all_cores(files_df):
            files_df = files_df.repartition(
                self.spark.sparkContext.defaultParallelism, "object_key"
            )
        map_records(files_df, write_objects, "object_key string").write.format(
            "noop"
        ).mode("append").save()
        return self


def open_bucket(spark: SparkSession, bucket: Bucket | str) -> Bucket:
    return bucket if isinstance(bucket, Bucket) else Bucket(spark, bucket)


def resolve_bucket(spark: SparkSession, base_uri: str, name: str) -> Bucket:
    """Return a bucket by name. ``base_uri`` is a scheme such as ``s3a://``, or a folder with a subfolder per bucket."""
    return Bucket(
        spark, base_uri + name if base_uri.endswith("/") else f"{base_uri}/{name}"
    )


def map_records(
    df: DataFrame, func: Callable[[Iterable[Record]], Iterable[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dictionaries. Intended for I/O that makes one request per file."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(record for batch in batches for record in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += len(result.get("content", b""))
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _with_columns(
    df: DataFrame,
    func: Callable[[Iterable[Record]], Iterable[Record]],
    new_columns_ddl: str,
) -> DataFrame:
    return map_records(df, func, f"{df.schema.toNullable().toDDL()}, {new_columns_ddl}")
