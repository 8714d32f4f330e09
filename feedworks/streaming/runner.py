"""Helpers for starting streaming queries and managing their lifecycle."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from feedworks import scratch
from feedworks.session import MAX_FILE_AGE, overridden, tuned_for_small_files

# A trigger is AVAILABLE_NOW (process the backlog and stop), an interval such as "20 seconds", or None (no delay).
AVAILABLE_NOW = "available-now"
Trigger = str | None

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader that processes each file once, regardless of its age."""
    # By default Spark ignores a new file whose timestamp is over a week older than the latest one it has seen.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=spark.conf.get(MAX_FILE_AGE, "36500d")
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``. Each query needs its own checkpoint."""
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint of its own")
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    return (
        writer.outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .start()
    )


def foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``, which must be idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            handler(batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch), checkpoint, trigger, output_mode
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the duration of the block, so that it is fetched and parsed only once."""
    # Compression costs more than it saves for data that is read only two or three times.
    with overridden(
        batch.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": False}
    ):
        batch.persist()
        try:
            yield batch
        finally:
            batch.unpersist()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits for any reason, and log an error if the query failed."""
    try:
        yield query
    finally:
        query.stop()
        if query.exception() is not None:
            _log.error(
                "stream %s failed after progress %s", query.id, query.lastProgress
            )


def run_stream(query: StreamingQuery) -> None:
    """Block until the query terminates. If it fails, stop it and raise its error."""
    with running(query):
        query.awaitTermination()


def drain(
    job: Callable[..., StreamingQuery], spark: SparkSession, *args: Any, **options: Any
) -> None:
    """Run a streaming job over all currently available data, then stop it."""
    with tuned_for_small_files(spark):
        run_stream(job(spark, *args, **options, trigger=AVAILABLE_NOW))
