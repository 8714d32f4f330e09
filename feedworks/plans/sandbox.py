"""Isolated environment for plans: a read-only snapshot and a writable scratch directory."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import scratch, storage
from feedworks.feeds.arrivals import NOTIFICATION_SCHEMA
from feedworks.feeds.geocodes import JSON_FILE_MARKER
from feedworks.sinks.archives import read_archive
from feedworks.sources.buckets import WorkingBucket
from feedworks.sources.topics import FolderBrokers, open_topic
from feedworks.streaming.runner import file_stream_reader
from feedworks.tables import FolderTable

TOPICS = (
    "case_messages",
    "regional_messages",
    "geocode_messages",
    "post_messages",
    "card_messages",
)

REGIONAL_BUCKET = "drop-regional"
DAILY_BUCKET = "drop-daily"
TRAVEL_BUCKET = "drop-travel"
TEXT_BUCKET = "drop-text"
GEO_BUCKET = "drop-geo"

_LANDED_FILES_SCHEMA = "object_key string, bucket string, size_bytes bigint, modified_at timestamp, content binary"


class Sandbox:
    """The input and output locations for a single plan run."""

    def __init__(self, spark: SparkSession, snapshot: str):
        self.spark = spark
        self._snapshot = snapshot

    def source(self, table: str) -> str:
        """Return the path of a snapshot table, which can also be used as a topic name or keyed table location."""
        return storage.join(self._snapshot, f"{table}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.source(name))

    def messages(self, topic: str) -> DataFrame:
        return self.published(self.source(topic))

    def all_topics(self) -> dict[str, str]:
        return {topic: self.source(topic) for topic in TOPICS}

    def landed_files(self, bucket: str | None = None, watch: bool = False) -> DataFrame:
        reader = file_stream_reader(self.spark) if watch else self.spark.read
        files = reader.schema(_LANDED_FILES_SCHEMA).parquet(self.source("landed_files"))
        return files if bucket is None else files.filter(F.col("bucket") == bucket)

    def json_files(self, bucket: str) -> DataFrame:
        return self.landed_files(bucket).filter(
            F.col("object_key").contains(JSON_FILE_MARKER)
        )

    def arrival_notices(self) -> DataFrame:
        return self.spark.read.schema(NOTIFICATION_SCHEMA).parquet(
            self.source("arrival_notices")
        )

    def path(self, name: str) -> str:
        """Return a path in this run's scratch directory."""
        return storage.join(self._scratch, name)

    @property
    def brokers(self) -> FolderBrokers:
        return FolderBrokers(self.path("topics"))

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    def send(self, topic: str, messages: DataFrame) -> None:
        """Atomically append the messages, unchanged, to a sandbox topic."""
        batch_path = storage.join(
            self.brokers.root, topic, f"delivery-{uuid.uuid4().hex}"
        )
        storage.commit_folder(self.spark, batch_path, messages.write.parquet)

    def published(self, topic: str) -> DataFrame:
        return open_topic(self.spark, self.brokers, topic).contents()

    def archived(self, name: str) -> DataFrame:
        return read_archive(self.spark, self.path(name))

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        null_keys: bool = False,
    ) -> FolderTable:
        return FolderTable(self.spark, self.path(name), keys, sequence_by, null_keys)

    def table_copy(self, name: str, keys: Sequence[str]) -> FolderTable:
        """Return a working copy of one of the snapshot's keyed tables."""
        copy = self.keyed_table(name, keys)
        copy.write(self.table(name))
        return copy

    def bucket_copy(self, files: DataFrame) -> WorkingBucket:
        """Unpack the packed files into a new working bucket and return it."""
        return WorkingBucket(self.spark).put(files)

    @cached_property
    def _scratch(self) -> str:
        return scratch.new_folder(self.spark, "sandbox")
