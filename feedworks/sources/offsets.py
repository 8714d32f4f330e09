"""Starting offsets for streaming a topic. They apply only to the first run; restarts resume from the checkpoint."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.times import timestamp_literal

EARLIEST = "earliest"
LATEST = "latest"

# Kafka's sentinel for a partition's latest offset. The sentinel for earliest, -2, compares lower than every real offset.
PARTITION_END = -1

# "earliest", "latest", or the first offset to read in each partition, as a mapping or a JSON string.
StartingOffsets = str | Mapping[int, int]


def parse_starting_offsets(
    starting_offsets: StartingOffsets, topic: str
) -> str | dict[int, int]:
    """Return ``"earliest"``, ``"latest"`` or offsets by partition. JSON may nest the offsets under the topic name."""
    if starting_offsets in (EARLIEST, LATEST):
        return starting_offsets
    try:
        offsets = (
            json.loads(starting_offsets)
            if isinstance(starting_offsets, str)
            else starting_offsets
        )
        return {
            int(partition): int(offset)
            for partition, offset in offsets.get(topic, offsets).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(
            f"not a starting position for topic {topic}: {starting_offsets!r}"
        ) from error


def offsets_at(messages_df: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return the minimum offset per partition among the messages that arrived at or after ``timestamp``."""
    min_offsets_df = (
        messages_df.filter(F.col("msg_time") >= timestamp_literal(timestamp))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
    )
    return dict(min_offsets_df.collect())
