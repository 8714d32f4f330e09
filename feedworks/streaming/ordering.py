"""Release a topic's messages in arrival order, even when its partitions are consumed at different rates.

A broker guarantees order only within a partition, so a micro-batch can contain messages newer than some still unread.
Each batch therefore looks up the topic's earliest unread message. Older messages are released, and the rest are
buffered in the checkpoint. Once the backlog is drained nothing is unread, so the buffer is fully flushed.

A buffered message is written once and read once. Only a late message, one that reaches the broker with a timestamp
older than messages already released, can be out of order. It is released immediately.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import storage
from feedworks.sources.offsets import StartingOffsets
from feedworks.sources.topics import Topic
from feedworks.streaming.runner import cached

_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class _Progress:
    """Stream progress after a batch. Timestamps are in microseconds.

    ``waiting`` holds ``[batch_id, min_time, max_time]`` for each batch with buffered messages, where the two times
    bound the timestamps of those messages.
    """

    last_offsets: dict[str, int] = field(default_factory=dict)
    first_unread: int | None = None
    clock: int | None = None
    waiting: list[list[int]] = field(default_factory=list)


class OrderedTopic:
    """Reads a topic in arrival order for one query. ``parse`` converts messages to rows and must keep ``msg_time``.

    Progress also depends on messages that ``parse`` filters out, so computing it fetches each batch a second time. To
    avoid that, have ``parse`` return a small row with the arrival columns for every message, and flag the rows to keep
    in the boolean column ``marked_by``. One cached copy then serves both purposes, and the released rows need no
    further caching.
    """

    def __init__(
        self,
        topic: Topic,
        checkpoint: str,
        starting_offsets: StartingOffsets,
        parse: Callable[[DataFrame], DataFrame],
        marked_by: str | None = None,
    ):
        self.checkpoint = checkpoint
        self.stream = topic.stream(checkpoint, starting_offsets)
        self.caches_rows = marked_by is not None
        self._spark = self.stream.sparkSession
        self._topic = topic
        self._parse = parse
        self._marked_by = marked_by
        self._written: dict[int, storage.OwnedFolder] = {}

    @contextmanager
    def release(self, messages: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Ingest a micro-batch and yield the rows that are ready for release. A replayed batch yields the same rows."""
        previous, parsed_df = self._progress(batch_id - 1), self._parse(messages)
        self._remove_all_but(
            {
                batch_id - 1,
                batch_id,
                *(buffered_id for buffered_id, _, _ in previous.waiting),
            }
        )
        with ExitStack() as caches:
            if self.caches_rows:
                messages = caches.enter_context(cached(parsed_df))
                parsed_df = messages.filter(F.col(self._marked_by)).drop(
                    self._marked_by
                )
            current = self._take_in(previous, messages, parsed_df, batch_id)
            is_ready = (
                F.lit(True)
                if current.first_unread is None
                else _arrived_before(current.first_unread)
            )

            def read_buffered(buffered_id: int, condition: Column) -> DataFrame:
                buffered_df = (
                    parsed_df.sparkSession.read.schema(parsed_df.schema)
                    .parquet(self._folder(buffered_id))
                    .filter(condition)
                )
                return (
                    caches.enter_context(cached(buffered_df))
                    if self.caches_rows
                    else buffered_df
                )

            if any(buffered_id == batch_id for buffered_id, _, _ in current.waiting):
                # Unpersist the batch and use the buffered copy instead, so that no row is cached twice.
                caches.close()
                released_df = read_buffered(batch_id, is_ready)
            else:
                released_df = parsed_df.filter(is_ready)
            for buffered_id, min_time, _ in previous.waiting:
                if current.first_unread is None or min_time < current.first_unread:
                    released_df = released_df.unionByName(
                        read_buffered(
                            buffered_id, is_ready & ~_arrived_before(min_time)
                        )
                    )
            yield released_df

    def clock(self, batch_id: int) -> Column:
        """Return the topic's watermark after a batch: a message timestamp that no unreleased message precedes."""
        return F.timestamp_micros(F.lit(self._progress(batch_id).clock).cast("bigint"))

    def _take_in(
        self,
        previous: _Progress,
        messages: DataFrame,
        parsed_df: DataFrame,
        batch_id: int,
    ) -> _Progress:
        """Commit a batch's progress, plus its rows if any need buffering. A replay reuses the committed progress."""

        def write_batch(folder: str) -> None:
            progress = self._advanced(previous, messages, batch_id)
            if any(buffered_id == batch_id for buffered_id, _, _ in progress.waiting):
                parsed_df.sortWithinPartitions("msg_time").write.parquet(folder)
            storage.get_or_create_metadata(
                self._spark,
                storage.join(folder, _PROGRESS_FILE),
                lambda: asdict(progress),
            )

        if not storage.exists(self._spark, self._folder(batch_id)):
            self._written[batch_id] = storage.commit_folder(
                self._spark, self._folder(batch_id), write_batch
            )
        return self._progress(batch_id)

    def _advanced(
        self, previous: _Progress, messages: DataFrame, batch_id: int
    ) -> _Progress:
        time_micros = F.unix_micros("msg_time")
        stats = (
            messages.groupBy("msg_partition")
            .agg(F.max("msg_offset"), F.min(time_micros), F.max(time_micros))
            .collect()
        )
        offsets = dict(previous.last_offsets)
        batch_ranges = list(previous.waiting)
        for partition, offset, _, _ in stats:
            offsets[str(partition)] = max(offset, offsets.get(str(partition), offset))
        if stats:
            batch_ranges.append(
                [
                    batch_id,
                    min(min_time for *_, min_time, _ in stats),
                    max(max_time for *_, max_time in stats),
                ]
            )
        unread_df = self._topic.next_messages(self.checkpoint, offsets)
        if previous.clock is not None:
            unread_df = unread_df.filter(~_arrived_before(previous.clock))
        ((first_unread,),) = unread_df.agg(F.min(time_micros)).collect()
        if first_unread is None:
            seen_times = [
                timestamp
                for timestamp in (
                    previous.clock,
                    *(max_time for _, _, max_time in batch_ranges),
                )
                if timestamp is not None
            ]
            return _Progress(offsets, clock=max(seen_times, default=None))
        buffered_ranges = [
            [buffered_id, max(min_time, first_unread), max_time]
            for buffered_id, min_time, max_time in batch_ranges
            if max_time >= first_unread
        ]
        return _Progress(offsets, first_unread, first_unread, buffered_ranges)

    def _progress(self, batch_id: int) -> _Progress:
        metadata = storage.read_metadata(
            self._spark, storage.join(self._folder(batch_id), _PROGRESS_FILE)
        )
        return _Progress(**metadata or {})

    def _remove_all_but(self, retained_ids: set[int]) -> None:
        """Remove the folders of finished batches. Only folders written by this run are removed."""
        for batch_id in set(self._written) - retained_ids:
            self._written.pop(batch_id).remove()

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.checkpoint, "waiting", f"batch-{batch_id}")


def _arrived_before(cutoff_micros: int) -> Column:
    return F.col("msg_time") < F.timestamp_micros(F.lit(cutoff_micros))
