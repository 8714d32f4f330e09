"""Message topics backed by Kafka, or by folders of Parquet files when no broker is available."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks import storage
from feedworks.operators.messages import (
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    has_arrival_columns,
)
from feedworks.sinks.archives import BatchArchive
from feedworks.sources.offsets import (
    EARLIEST,
    LATEST,
    PARTITION_END,
    StartingOffsets,
    parse_starting_offsets,
)
from feedworks.sources.security import SecurityProfile
from feedworks.streaming.runner import (
    BatchHandler,
    Trigger,
    foreach_batch,
    start,
    file_stream_reader,
)

KAFKA_FORMAT = "kafka"
_FOLDER_SCHEME = "folder:"

# By default Spark reads each Kafka partition in a single task, regardless of its size.
_SPLIT_HOT_PARTITIONS = {"maxRecordsPerPartition": 1_000_000}

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33

# Number of partitions in a folder topic that is populated from a table.
_FOLDER_PARTITIONS = 64

# The columns or expressions, named ``key`` and ``value``, that convert a row to a message.
Record = Sequence[Column | str]
_KEY_AND_VALUE = ("key", "value")


class Topic(ABC):
    """Base class for topics. Reads use the envelope schema; writes take a ``value`` column and an optional ``key``."""

    reading_options: Mapping[str, object]
    writing_options: Mapping[str, object]

    @abstractmethod
    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets = EARLIEST,
        ordered: bool = False,
    ) -> DataFrame:
        """Return a streaming DataFrame for the query that owns ``checkpoint``.

        Per-partition starting offsets restrict the read to those partitions. Hot partitions are split across tasks
        unless ``ordered`` is set, which preserves message order when forwarding to another topic.
        """

    @abstractmethod
    def contents(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def next_messages(
        self, checkpoint: str, last_offsets: Mapping[str, int]
    ) -> DataFrame:
        """Return ``msg_time`` for at least the stream's next unread message in each partition."""

    @abstractmethod
    def fill(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        delivery_id: str,
        record: Record = _KEY_AND_VALUE,
    ) -> None:
        """Publish a batch, ordered by ``order_by`` within each key. ``delivery_id`` identifies it across reruns.

        ``df`` may be evaluated twice, so put expensive serialization in ``record``, which is evaluated once.
        """

    @abstractmethod
    def publisher(self, checkpoint: str) -> BatchHandler:
        """Return a handler that publishes one micro-batch of the query that owns ``checkpoint``."""

    def publish(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        """Start a streaming query that publishes ``messages`` to the topic."""
        return foreach_batch(messages, self.publisher(checkpoint), checkpoint, trigger)


@dataclass(frozen=True)
class KafkaBrokers:
    """Kafka cluster settings. ``options``, such as ``maxOffsetsPerTrigger``, are passed through to Spark's connector.

    Streams skip messages that expired before they were read, unless ``fail_on_data_loss`` is set.
    """

    servers: str
    security: SecurityProfile | None = None
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def connector_options(self) -> dict[str, str]:
        security_options = self.security.kafka_options() if self.security else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            **self.options,
            **security_options,
        }


@dataclass(frozen=True)
class FolderBrokers:
    """Topics stored as folders under ``root``. A topic name with a slash is a standalone path, such as an export."""

    root: str
    fail_on_data_loss: bool = False
    files_per_batch: int | None = None
    security: SecurityProfile | None = None


# A string is either a list of Kafka bootstrap servers or "folder:" followed by a path.
Brokers = KafkaBrokers | FolderBrokers | str


def parse_brokers(brokers: Brokers) -> KafkaBrokers | FolderBrokers:
    if not isinstance(brokers, str):
        return brokers
    if brokers.startswith(_FOLDER_SCHEME):
        return FolderBrokers(brokers.removeprefix(_FOLDER_SCHEME))
    return KafkaBrokers(brokers)


def open_topic(spark: SparkSession, brokers: Brokers, name: str) -> Topic:
    """Return the named Kafka or folder topic, depending on ``brokers``."""
    brokers = parse_brokers(brokers)
    return (
        KafkaTopic(spark, brokers, name)
        if isinstance(brokers, KafkaBrokers)
        else FolderTopic(spark, brokers, name)
    )


def read_topics(
    spark: SparkSession, brokers: Brokers, topics: Mapping[str, str]
) -> DataFrame:
    """Read several topics in full and union them. ``topics`` maps each ``feed`` column value to a topic name."""
    dfs = [
        open_topic(spark, brokers, topics[feed])
        .contents()
        .withColumn("feed", F.lit(feed))
        for feed in topics
    ]
    return reduce(DataFrame.unionByName, dfs)


class KafkaTopic(Topic):
    """A topic accessed through Spark's Kafka connector, with at-least-once publishing."""

    def __init__(self, spark: SparkSession, brokers: KafkaBrokers, name: str):
        self._spark = spark
        self.reading_options = {
            "failOnDataLoss": brokers.fail_on_data_loss,
            **brokers.connector_options(),
        }
        self.writing_options = {**brokers.connector_options(), "topic": name}
        self._name = name

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets = EARLIEST,
        ordered: bool = False,
    ) -> DataFrame:
        offsets = parse_starting_offsets(starting_offsets, self._name)
        if isinstance(offsets, str):
            position = {"subscribe": self._name, "startingOffsets": offsets}
        else:
            position = self._assignment(offsets)
        options = (
            ({} if ordered else _SPLIT_HOT_PARTITIONS) | self.reading_options | position
        )
        return self._in_envelope(
            self._spark.readStream.format(KAFKA_FORMAT).load(**options)
        )

    def contents(self) -> DataFrame:
        options = (
            _SPLIT_HOT_PARTITIONS | self.reading_options | {"subscribe": self._name}
        )
        return self._in_envelope(self._spark.read.format(KAFKA_FORMAT).load(**options))

    def next_messages(
        self, checkpoint: str, last_offsets: Mapping[str, int]
    ) -> DataFrame:
        """Check only the partitions read so far, since Spark includes every partition with a backlog in each batch."""

        def take_first_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from islice(batches, 1)

        if not last_offsets:
            return self._spark.createDataFrame([], ENVELOPE_SCHEMA)
        position = self._assignment(
            {int(partition): offset + 1 for partition, offset in last_offsets.items()}
        )
        backlog = self._in_envelope(
            self._spark.read.format(KAFKA_FORMAT).load(
                **self.reading_options | position
            )
        )
        # Each task reads one partition in timestamp order and stops after the first few thousand messages.
        return (
            backlog.filter(_is_after_offsets(last_offsets))
            .select("msg_time")
            .mapInArrow(take_first_batch, "msg_time timestamp")
        )

    def fill(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        delivery_id: str,
        record: Record = _KEY_AND_VALUE,
    ) -> None:
        self._send(self._in_key_order(df.select(*order_by, *record), order_by))

    def publisher(self, checkpoint: str) -> BatchHandler:
        def publish_batch(messages: DataFrame, _: int) -> None:
            # Consumers rely on per-key ordering, which an upstream shuffle may have broken.
            needs_sort = "key" in messages.columns and has_arrival_columns(messages)
            self._send(
                self._in_key_order(messages, MESSAGE_ID) if needs_sort else messages
            )

        return publish_batch

    def publish(
        self, messages: DataFrame, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        writer = (
            self._records(messages)
            .writeStream.format(KAFKA_FORMAT)
            .options(**self.writing_options)
        )
        return start(writer, checkpoint, trigger)

    def _send(self, messages: DataFrame) -> None:
        self._records(messages).write.format(KAFKA_FORMAT).mode("append").options(
            **self.writing_options
        ).save()

    def _assignment(self, offsets: Mapping[int, int]) -> dict[str, str]:
        return {
            "assign": json.dumps({self._name: sorted(offsets)}),
            "startingOffsets": json.dumps({self._name: offsets}),
        }

    @staticmethod
    def _in_key_order(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Repartition by key and sort. Kafka preserves a key's order only if a single producer sends it."""
        return messages.repartition(_partition_hash(order_by)).sortWithinPartitions(
            *order_by
        )

    @staticmethod
    def _records(messages: DataFrame) -> DataFrame:
        return messages.select(
            *[name for name in ("key", "value") if name in messages.columns]
        )

    @staticmethod
    def _in_envelope(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("bigint").alias("msg_partition"),
            "topic",
            F.col("timestamp").alias("msg_time"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )


class FolderTopic(Topic):
    """A topic stored as Parquet files in the envelope schema, with exactly-once publishing from a single stream.

    Messages forwarded from another topic keep their partition, offset and timestamp.
    """

    def __init__(self, spark: SparkSession, brokers: FolderBrokers, name: str):
        self._spark = spark
        self._brokers = brokers
        self._path = (
            name.rstrip("/") if "/" in name else storage.join(brokers.root, name)
        )
        self._name = self._path.rpartition("/")[2]
        self.writing_options = (
            brokers.security.kafka_options() if brokers.security else {}
        )
        self.reading_options = {
            "ignoreMissingFiles": not brokers.fail_on_data_loss,
            **self.writing_options,
        }

    def stream(
        self,
        checkpoint: str,
        starting_offsets: StartingOffsets = EARLIEST,
        ordered: bool = False,
    ) -> DataFrame:
        offsets = parse_starting_offsets(starting_offsets, self._name)
        start_position = storage.get_or_create_metadata(
            self._spark, self._start_note(checkpoint), lambda: self._resolve(offsets)
        )
        reader = file_stream_reader(self._spark, self._brokers.files_per_batch).schema(
            ENVELOPE_SCHEMA
        )
        return (
            reader.options(**self.reading_options)
            .parquet(self._path)
            .filter(self._at_or_past(start_position))
        )

    def contents(self) -> DataFrame:
        return self._spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self._path, recursiveFileLookup=True
        )

    def next_messages(
        self, checkpoint: str, last_offsets: Mapping[str, int]
    ) -> DataFrame:
        start_filter = self._at_or_past(
            storage.read_metadata(self._spark, self._start_note(checkpoint))
        )
        reader = self._spark.read.schema(ENVELOPE_SCHEMA).options(
            **self.reading_options, recursiveFileLookup=True
        )
        return reader.parquet(self._path).filter(
            start_filter & _is_after_offsets(last_offsets)
        )

    def fill(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        delivery_id: str,
        record: Record = _KEY_AND_VALUE,
    ) -> None:
        """Write a batch once per ``delivery_id``. Offsets encode the order, so many tasks can write one hot key."""
        folder = storage.join(self._path, f"delivery-{delivery_id}")
        if storage.exists(self._spark, folder):
            return
        last_offsets = (
            self._ends()["offsets"] if storage.exists(self._spark, self._path) else {}
        )
        arrival_columns = {
            "msg_offset": F.monotonically_increasing_id()
            + max(last_offsets.values(), default=-1)
            + 1,
            "msg_partition": F.pmod(
                _partition_hash(order_by), F.lit(_FOLDER_PARTITIONS)
            ),
            "msg_time": F.current_timestamp(),
        }
        # Spark evaluates everything upstream of a range shuffle twice, the first time to sample the range bounds.
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        messages = sorted_df.select(*order_by, *record).withColumns(arrival_columns)
        write = (
            self._in_envelope(messages, 0).write.options(**self.writing_options).parquet
        )
        storage.commit_folder(self._spark, folder, write)

    def publisher(self, checkpoint: str) -> BatchHandler:
        archive = BatchArchive(
            self._spark, self._path, checkpoint, self.writing_options
        )
        return lambda messages, batch_id: archive.append(
            self._in_envelope(messages, batch_id), batch_id
        )

    def _start_note(self, checkpoint: str) -> str:
        return storage.join(checkpoint, f"start-of-{self._name}.json")

    def _resolve(self, offsets: str | dict[int, int]) -> dict:
        starts_at_end = offsets == LATEST or (
            isinstance(offsets, dict) and PARTITION_END in offsets.values()
        )
        return {"first": offsets, **(self._ends() if starts_at_end else {})}

    def _ends(self) -> dict:
        """Return each partition's last offset and the latest file modification time."""
        stats = (
            self.contents()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset"), F.max(_file_modification_time()))
            .collect()
        )
        offsets = {partition: offset for partition, offset, _ in stats}
        return {
            "offsets": offsets,
            "written": max((modified_at for *_, modified_at in stats), default=0),
        }

    @staticmethod
    def _at_or_past(position: Mapping) -> Column:
        if position["first"] == EARLIEST:
            return F.lit(True)
        # Unlike a broker, a folder can receive lower offsets later, so also check the file modification time.
        is_new = _is_after_offsets(position.get("offsets", {})) | (
            _file_modification_time() > position.get("written", 0)
        )
        if position["first"] == LATEST:
            return is_new
        offset = _lookup_partition_offset(position["first"])
        return F.when(offset == PARTITION_END, is_new).otherwise(
            F.col("msg_offset") >= offset
        )

    def _in_envelope(self, messages: DataFrame, batch_id: int) -> DataFrame:
        if not has_arrival_columns(messages):
            row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
            messages = messages.withColumns(
                {
                    "msg_offset": row_index + (batch_id << _ROW_BITS),
                    "msg_partition": F.spark_partition_id().cast("bigint"),
                    "msg_time": F.current_timestamp(),
                }
            )
        return messages.select(
            "msg_offset",
            "msg_partition",
            F.lit(self._name).alias("topic"),
            "msg_time",
            (F.col("key") if "key" in messages.columns else F.lit(None))
            .cast("binary")
            .alias("msg_key"),
            F.col("value").cast("binary").alias("msg_value"),
        )


def _partition_hash(fallback_columns: Sequence[str]) -> Column:
    """Hash the key to colocate its messages. Null keys use ``fallback_columns`` to spread across partitions."""
    return F.when(F.isnull("key"), F.xxhash64(*fallback_columns)).otherwise(
        F.xxhash64("key")
    )


def _lookup_partition_offset(offsets: Mapping[str, int]) -> Column:
    offset_map = F.from_json(F.lit(json.dumps(offsets)), "map<string,bigint>")
    return F.try_element_at(offset_map, F.col("msg_partition").cast("string"))


def _is_after_offsets(last_offsets: Mapping[str, int]) -> Column:
    """Match messages past their partition's last offset, and all messages in partitions with no recorded offset."""
    return F.coalesce(
        F.col("msg_offset") > _lookup_partition_offset(last_offsets), F.lit(True)
    )


def _file_modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")
