"""Windowed aggregates that include every message, no matter how late it arrives.

Spark's streaming aggregation keeps all state on the executors unless a watermark lets it drop late data. Sums and
maxima are mergeable, so this module stores totals in the checkpoint, and each batch reads only the days it affects.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedworks.scratch import pin
from feedworks.streaming.memory import foreach_batch_once, open_state_table
from feedworks.streaming.runner import Trigger


def maintain_running_totals(
    stream_df: DataFrame,
    keys: Sequence[str],
    day_number: Column,
    aggregations: Mapping[str, Callable[[str], Column]],
    sink: Callable[[DataFrame], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that calls ``sink`` with the updated totals for the keys in each micro-batch.

    ``aggregations`` maps columns to ``F.sum``, ``F.max`` or ``F.min``. ``day_number`` must be derived from the keys.
    Totals are absolute rather than deltas, so replaying a batch does not double-count.
    """
    state_table = open_state_table(
        stream_df.sparkSession, checkpoint, keys, bucket=day_number
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return pin(
            df.groupBy(*keys).agg(
                *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate(batch_df)
        if batch_id:
            totals_df = aggregate(
                totals_df.unionByName(state_table.read(matching=totals_df))
            )
        sink(totals_df)
        state_table.write(totals_df)

    return foreach_batch_once(
        stream_df.select(*keys, *aggregations),
        state_table,
        process_batch,
        checkpoint,
        trigger,
    )
