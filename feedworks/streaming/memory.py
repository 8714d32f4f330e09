"""Per-key state for streams with heavily skewed keys.

Spark's stateful operators send all of a key's messages to one task. Here each micro-batch is processed with ordinary
batch operators, which can split a key across tasks, and only a per-key aggregate is kept, in a state table inside the
checkpoint. That table is written exactly once per batch, after the batch's output, so a replayed batch either sees the
previous state or detects that it has already been committed.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks import storage
from feedworks.functions.times import to_micros
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.operators.running import RunningAggregate, with_running_aggregates
from feedworks.scratch import pin
from feedworks.sinks.archives import claim_folder
from feedworks.streaming.ordering import OrderedTopic
from feedworks.streaming.runner import BatchHandler, Trigger, cached, foreach_batch
from feedworks.tables import FolderTable, KeyedTable
from feedworks.tables.folder import hash_bucket

# Each batch of a stateful stream adds a folder to its state table, so batches should not run back to back.
DEFAULT_STATE_TRIGGER = "2 minutes"

_MAX_COLUMN = "greatest"


def open_state_table(
    spark: SparkSession,
    checkpoint: str,
    keys: Sequence[str],
    sequence_by: Sequence[str] = (),
    bucket: Column | None = None,
) -> FolderTable:
    """Open a stream's state table, bucketed by key hash by default. A batch reads only the buckets for its keys."""
    bucket = hash_bucket(keys) if bucket is None else bucket
    return FolderTable(
        spark,
        storage.join(checkpoint, "memory"),
        keys,
        sequence_by,
        null_keys=True,
        bucket=bucket,
    )


def foreach_batch_once(
    stream: DataFrame,
    state_table: FolderTable,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that skips already committed batches. ``handler`` must end with one write to ``state_table``."""
    claim_folder(stream.sparkSession, state_table.path, checkpoint)

    def process_if_new(batch: DataFrame, batch_id: int) -> None:
        committed_count = state_table.version()
        if committed_count == batch_id:
            handler(batch, batch_id)
        elif committed_count != batch_id + 1:
            raise RuntimeError(
                f"{state_table.path} has seen {committed_count} batches, which is out of step with batch {batch_id}"
            )

    return foreach_batch(stream, process_if_new, checkpoint, trigger)


class RunningMaxState:
    """Tracks the running maximum of ``value`` over each key's preceding messages.

    If ``value`` is a timestamp, ``forget_after`` acts as a state TTL: values more than that long before a batch's
    earliest message may be evicted.
    """

    def __init__(
        self,
        source: OrderedTopic,
        keys: Sequence[str],
        value: Column,
        forget_after: timedelta | None = None,
    ):
        self._source = source
        self._keys = keys
        self._value = value
        self._forget_after = forget_after
        self._memory = open_state_table(
            source.stream.sparkSession, source.checkpoint, keys, [_MAX_COLUMN]
        )

    def start(self, handler: BatchHandler, trigger: Trigger) -> StreamingQuery:
        """Stream the source's rows in arrival order to ``handler``, which must use :meth:`added_to` once per batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with self._source.release(batch, batch_id) as released_df:
                handler(released_df, batch_id)

        return foreach_batch_once(
            self._source.stream,
            self._memory,
            process_batch,
            self._source.checkpoint,
            trigger,
        )

    @contextmanager
    def added_to(self, batch: DataFrame, output_column: str) -> Iterator[DataFrame]:
        """Yield the batch with ``output_column`` set to the maximum value over preceding messages with the same key.

        Write the output inside the block. The state is updated only if the block exits without an error.
        """
        values_df = batch.withColumn(_MAX_COLUMN, self._value)
        with nullcontext() if self._source.caches_rows else cached(values_df):
            combined_df = values_df
            if self._memory.version():
                # State rows have a null arrival time, so they sort before all messages.
                combined_df = values_df.unionByName(
                    pin(self._memory.read(matching=values_df)), allowMissingColumns=True
                )
            running_max_df = with_running_aggregates(
                combined_df,
                self._keys,
                ARRIVAL_ORDER,
                **{output_column: RunningAggregate(F.max, F.col(_MAX_COLUMN))},
            )
            yield running_max_df.filter(F.isnotnull("msg_time")).drop(_MAX_COLUMN)
            batch_max_df = (
                values_df.filter(F.isnotnull(_MAX_COLUMN))
                .groupBy(*self._keys)
                .agg(F.max(_MAX_COLUMN).alias(_MAX_COLUMN))
            )
            self._memory.write(batch_max_df, retain=self._still_needed(values_df))

    def _still_needed(self, batch: DataFrame) -> Column | None:
        if self._forget_after is None:
            return None
        batch_start = batch.agg(F.min(F.unix_micros("msg_time"))).scalar()
        return F.coalesce(
            F.unix_micros(_MAX_COLUMN) >= batch_start - to_micros(self._forget_after),
            F.lit(True),
        )


class ArrivalOrderUpserter:
    """Upserts the latest message per key by arrival order, even if batches deliver messages out of order.

    A table sequenced by arrival enforces this itself. For other tables, each key's latest arrival is stored in the
    checkpoint, so the target table needs no extra columns and is never read.
    """

    def __init__(self, table: KeyedTable, checkpoint: str):
        self._table = table
        self._memory = open_state_table(
            table.spark, checkpoint, table.keys, ARRIVAL_ORDER
        )

    def upsert(
        self, messages: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Keep the latest message per key, apply ``transform`` and upsert the result. Replays are idempotent."""
        latest_df = self._table.winners(messages, ARRIVAL_ORDER)
        keys = self._table.keys
        if self._table.sequence_by:
            self._table.write(transform(latest_df))
            return
        latest_df = pin(latest_df)
        if self._memory.version():
            key = F.struct(*keys)
            arrival = F.struct(*ARRIVAL_ORDER)
            state_df = self._memory.read(matching=latest_df).select(
                key.alias("_key"), arrival.alias("_last")
            )
            is_stale = (key == F.col("_key")) & (arrival < F.col("_last"))
            latest_df = pin(latest_df.join(state_df, is_stale, "left_anti"))
        self._table.write(transform(latest_df))
        self._memory.write(latest_df.select(*keys, *ARRIVAL_ORDER))
