"""Abstract base class for keyed tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks.functions.text import named
from feedworks.operators.ranking import latest_per_key
from feedworks.streaming.runner import Trigger, foreach_batch


class KeyedTable(ABC):
    """A table with one row per value of ``keys``.

    An incoming row replaces the entire existing row. If ``sequence_by`` is set, a row with a lower sequence than the
    existing row is ignored, so late and duplicate deliveries are safe. Rows with a null key are dropped unless
    ``null_keys`` allows null as a regular key value. ``options`` are passed to the store on every read and write.
    """

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        null_keys: bool = False,
        options: Mapping[str, str] | None = None,
    ):
        if isinstance(keys, str) or not keys:
            raise ValueError("a keyed table needs a list of key columns")
        self.spark = spark
        self.keys = tuple(keys)
        self.sequence_by = tuple(sequence_by)
        self.null_keys = null_keys
        self.options = dict(options or {})

    def create(self, schema: StructType) -> "KeyedTable":
        """Create the table if it does not exist. Only needed for stores that don't create it on first write."""
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def write(self, df: DataFrame) -> None:
        """Upsert rows whose keys are already validated and deduplicated."""

    @abstractmethod
    def discard(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``df``, if the store supports deletes."""

    def upsert(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Insert rows with new keys, replace rows with existing keys and leave the rest unchanged. Idempotent."""
        self.write(self.winners(df, order_by))

    def upsert_stream(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        trigger: Trigger,
        order_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch. Batch replays are idempotent."""
        return foreach_batch(
            stream_df,
            lambda batch_df, _: self.upsert(batch_df, order_by),
            checkpoint,
            trigger,
        )

    def winners(
        self, df: DataFrame, order_by: Sequence[str] = (), count_as: str | None = None
    ) -> DataFrame:
        """Return the row an upsert would write for each key: the latest by ``sequence_by``, then by ``order_by``."""
        valid_df = df if self.null_keys else df.filter(~self.has_null_key())
        return latest_per_key(
            valid_df, self.keys, [*self.sequence_by, *order_by], count_as
        )

    def has_null_key(self) -> Column:
        return reduce(or_, [named(key).isNull() for key in self.keys])
