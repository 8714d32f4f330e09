"""Append-only Parquet archives and ORC exports.

A streaming archive is bound to its checkpoint. A new checkpoint would restart batch IDs at 0, so its batches would be
skipped as already committed. A new archive would miss everything the checkpoint has already processed. Each archive
therefore records the stream that owns it, and both mismatches are rejected.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks import storage
from feedworks.functions.text import named
from feedworks.streaming.runner import Trigger, start

_OWNER_FILE = "_stream.json"
_SPARK_SINK_LOG = "_spark_metadata"
_SPARK_COMMIT_LOG = "commits"
_BATCH_COLUMN = "micro_batch"


class ArchiveConflict(RuntimeError):
    """Raised when writing to an archive would lose rows or hide them from readers."""


def archive_stream(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a streaming query that appends to a Parquet archive with exactly-once semantics."""
    claim_folder(df.sparkSession, folder, checkpoint)
    _enforce_schema(df, folder)
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", folder)
    )
    return start(writer, checkpoint, trigger)


class BatchArchive:
    """A Parquet archive for micro-batch handlers. Writes are idempotent, so replayed batches are not duplicated."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint: str,
        options: Mapping[str, object] | None = None,
    ):
        claim_folder(spark, folder, checkpoint)
        self._spark = spark
        self._folder = folder
        self._options = options or {}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        if not self.holds(batch_id):
            _enforce_schema(df, self._folder)
            write = df.write.options(**self._options).parquet
            storage.commit_folder(
                self._spark, _batch_folder(self._folder, batch_id), write
            )

    def holds(self, batch_id: int) -> bool:
        return storage.exists(self._spark, _batch_folder(self._folder, batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Read a committed micro-batch, which may have been written by an earlier attempt."""
        reader = self._spark.read.schema(read_archive_schema(self._spark, self._folder))
        return reader.parquet(_batch_folder(self._folder, batch_id))


def append_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append to a Parquet archive that no stream owns. Not idempotent: reloading the same rows creates duplicates."""
    spark = df.sparkSession
    if any(
        storage.exists(spark, storage.join(folder, name))
        for name in (_OWNER_FILE, _SPARK_SINK_LOG)
    ):
        raise ArchiveConflict(
            f"{folder} belongs to a stream, and its readers would not see rows added by a load"
        )
    _enforce_schema(df, folder)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)


def write_orc(df: DataFrame, folder: str) -> None:
    """Write ``df`` as ORC to a folder that must not already exist."""
    if storage.exists(df.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    df.write.orc(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's committed rows, if any. Files left by failed attempts are ignored."""
    schema_ddl = read_archive_schema(spark, folder)
    if schema_ddl is None:
        return spark.read.parquet(folder)
    schema = StructType.fromDDL(schema_ddl)
    return spark.read.schema(schema).parquet(folder).select(*map(named, schema.names))


def read_archive_schema(spark: SparkSession, folder: str) -> str | None:
    """Return the archive's latest schema as DDL, or None if nothing has been written yet."""
    return (_read_schema_versions(spark, folder) or [None])[-1]


def evolve_archive_schema(spark: SparkSession, folder: str, schema: StructType) -> int:
    """Evolve the archive to ``schema`` and return its 1-based version. New columns read as null in older files.

    Reordering columns does not create a new version. Dropping a column or changing its type is rejected.
    """
    versions, schema = _read_schema_versions(spark, folder), schema.toNullable()
    current_schema = StructType.fromDDL(versions[-1]) if versions else StructType()
    if incompatible_fields := [
        field.simpleString() for field in current_schema if field not in schema.fields
    ]:
        raise ArchiveConflict(
            f"{folder} has the columns {', '.join(incompatible_fields)}, which the new schema drops or retypes"
        )
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ArchiveConflict(
            "an archive can't have columns whose names differ only in case"
        )
    if len(schema) > len(current_schema):
        versions.append(
            storage.get_or_create_metadata(
                spark, _schema_file_path(folder, len(versions) + 1), schema.toDDL
            )
        )
    return len(versions)


def claim_folder(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Register the stream that uses ``checkpoint`` as the owner of a new folder, or verify that it already owns it."""
    stream_id = storage.folder_id(spark, checkpoint)

    def validate_first_claim() -> str:
        if storage.has_data(spark, folder) or storage.exists(
            spark, storage.join(folder, _SPARK_SINK_LOG)
        ):
            raise ArchiveConflict(
                f"{folder} already holds rows that this stream did not write"
            )
        if storage.has_data(spark, storage.join(checkpoint, _SPARK_COMMIT_LOG)):
            raise ArchiveConflict(
                f"{checkpoint} has already been used, so {folder} would lack its earlier messages"
            )
        return stream_id

    if (
        storage.get_or_create_metadata(
            spark, storage.join(folder, _OWNER_FILE), validate_first_claim
        )
        != stream_id
    ):
        raise ArchiveConflict(
            f"{folder} belongs to another checkpoint than {checkpoint}"
        )


def _batch_folder(folder: str, batch_id: int) -> str:
    return storage.join(folder, f"{_BATCH_COLUMN}={batch_id}")


def _schema_file_path(folder: str, version: int) -> str:
    return storage.join(
        folder, "_schema.json" if version == 1 else f"_schema-{version}.json"
    )


def _read_schema_versions(spark: SparkSession, folder: str) -> list[str]:
    schema_ddls = (
        storage.read_metadata(spark, _schema_file_path(folder, version))
        for version in itertools.count(1)
    )
    return list(itertools.takewhile(bool, schema_ddls))


def _enforce_schema(df: DataFrame, folder: str) -> None:
    """Record the schema on first write and reject later mismatches, which would make the archive unreadable."""
    actual_ddl = df.schema.toNullable().toDDL()
    spark = df.sparkSession
    expected_ddl = read_archive_schema(spark, folder) or storage.get_or_create_metadata(
        spark, _schema_file_path(folder, 1), lambda: actual_ddl
    )
    if expected_ddl != actual_ddl:
        raise ArchiveConflict(
            f"{folder} has the columns {expected_ddl}, not {actual_ddl}"
        )
