"""A merge-on-read keyed table on plain Parquet, for clusters without a store or table format that supports upserts.

Each write appends a numbered segment folder containing only its own rows, so write cost is independent of table size.
Reads return the latest row per key. Every 8th write compacts the last 8 writes, every 64th the last 64, and so on,
which keeps both read and write amplification low. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks import storage
from feedworks.functions.text import named
from feedworks.operators.ranking import latest_per_key
from feedworks.operators.sizing import fits_broadcast
from feedworks.tables.base import KeyedTable

_DEFINITION_FILE = "_table.json"
_MERGE_WIDTH = 8
_WRITE_NO = "_write_no"
_BUCKET = "_bucket"

# Parquet data skipping works per row group, so bucketed tables use small row groups.
_BUCKETED_GROUP_BYTES = 1 << 20

# Reads that need more buckets than this do a full scan, because pruning would skip almost nothing.
_MAX_FILTER_BUCKETS = 4096


class _Segment(NamedTuple):
    """A folder containing the merged result of a range of consecutive writes."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"writes-{self.first:010d}-{self.last:010d}"


class FolderTable(KeyedTable):
    """A Parquet table whose first write fixes its schema, keys and sequence columns. Plain Parquet opens read-only.

    ``bucket`` is an integer expression derived from the keys. If set, rows are stored sorted by bucket, so key lookups
    read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        null_keys: bool = False,
        bucket: Column | None = None,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, keys, sequence_by, null_keys, options)
        self.path = path
        self._bucket = bucket
        self._schema: StructType | None = None
        self._written: dict[_Segment, storage.OwnedFolder] = {}
        self._superseded: list[storage.OwnedFolder] = []
        self._load_definition()

    def version(self) -> int:
        """Return the number of committed writes."""
        return max((segment.last for segment in self._current()), default=0)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching`` to avoid merging the rest."""
        if not self._load_definition():
            return self._restricted(
                self.spark.read.options(**self.options).parquet(self.path), matching
            )
        return self._merged(self._current(), matching)

    def versions(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the stored rows in ``buckets`` (default: all), including superseded versions, without a shuffle."""
        return reduce(
            DataFrame.unionByName, self._parts(self._current(), buckets)
        ).drop(_WRITE_NO)

    def write(self, df: DataFrame, retain: Column | None = None) -> None:
        """Upsert rows with unique keys. Stored rows that don't satisfy ``retain`` may be dropped during compaction."""
        version = self.version() + 1
        self._commit(self._conformed(df), _Segment(version, version))
        span = 1
        while version % (span * _MERGE_WIDTH) == 0:
            span *= _MERGE_WIDTH
        to_compact = (
            [segment for segment in self._current() if segment.last > version - span]
            if span > 1
            else []
        )
        if len(to_compact) > 1:
            merged_df = self._merged(to_compact)
            self._supersede(
                merged_df if retain is None else merged_df.filter(retain),
                _Segment(to_compact[0].first, version),
            )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which must have unique keys."""
        self._supersede(self._conformed(df), _Segment(1, self.version() + 1))

    def discard(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``df``. This rewrites the table, so use it only for rare corrections."""
        delete_keys_df = df.select(self._key().alias("_unwanted"))
        self.replace(
            self.read().join(
                delete_keys_df, self._key() == F.col("_unwanted"), "left_anti"
            )
        )

    def _current(self) -> list[_Segment]:
        """Return the segments that have not been superseded, oldest first."""
        names = storage.list_child_names(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(r"writes-(\d+)-(\d+)", name) for name in names)
        )
        segments = [_Segment(int(match[1]), int(match[2])) for match in matches]
        active_segments = []
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active_segments or segment.last > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _merged(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self._schema)
        base_df, *delta_dfs = self._parts(segments, self._buckets_of(matching))
        if not delta_dfs:
            return self._restricted(base_df, matching).drop(_WRITE_NO)
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        changed_keys_df = changes_df.select(self._key().alias("_wanted"))
        if (
            matching is not None
            or fits_broadcast(base_df)
            or not fits_broadcast(changed_keys_df)
        ):
            return self._latest(
                self._restricted(base_df.unionByName(changes_df), matching)
            )
        # Large table with few changes: broadcast the changed keys so that only their rows are shuffled.
        join_args = F.broadcast(changed_keys_df), self._key() == F.col("_wanted")
        unchanged_df = base_df.join(*join_args, "left_anti")
        matched_df = base_df.join(*join_args, "left_semi")
        latest_df = self._latest(
            matched_df.unionByName(changes_df) if self.sequence_by else changes_df
        )
        return unchanged_df.drop(_WRITE_NO).unionByName(latest_df)

    def _parts(
        self, segments: Sequence[_Segment], buckets: Collection[int] | None
    ) -> list[DataFrame]:
        reader = self.spark.read.options(**self.options).schema(
            StructType([*self._schema]).add(_BUCKET, "long")
        )
        bucket_filter = (
            "true"
            if buckets is None
            else f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        segment_dfs = [
            reader.parquet(self._folder(segment)).filter(bucket_filter).drop(_BUCKET)
            for segment in segments
        ]
        return [
            df.withColumn(_WRITE_NO, F.lit(segment.last))
            for df, segment in zip(segment_dfs, segments)
        ]

    def _buckets_of(self, df: DataFrame | None) -> list[int] | None:
        if df is None or self._bucket is None:
            return None
        buckets = (
            df.select(self._bucket).distinct().limit(_MAX_FILTER_BUCKETS + 1).collect()
        )
        return (
            [bucket for (bucket,) in buckets]
            if len(buckets) <= _MAX_FILTER_BUCKETS
            else None
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.sequence_by, _WRITE_NO]).drop(
            _WRITE_NO
        )

    def _restricted(self, df: DataFrame, matching: DataFrame | None) -> DataFrame:
        if matching is None:
            return df
        keys_df = matching.select(self._key().alias("_wanted")).distinct()
        return df.join(keys_df, self._key() == F.col("_wanted"), "left_semi")

    def _key(self) -> Column:
        """Return the key columns as a struct, for use as a null-safe join key."""
        return F.struct(*map(named, self.keys))

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, creating the table definition on the first write."""
        if not self._load_definition():
            self._define(df.schema)
        unknown_cols = [name for name in df.columns if name not in self._schema.names]
        if unknown_cols:
            raise ValueError(f"the table at {self.path} has no columns {unknown_cols}")
        return df.to(self._schema)

    def _define(self, schema: StructType) -> None:
        missing_cols = [
            name for name in (*self.keys, *self.sequence_by) if name not in schema.names
        ]
        if missing_cols:
            raise ValueError(
                f"the rows lack the key or sequence columns {missing_cols}"
            )
        if storage.has_data(self.spark, self.path):
            raise FileExistsError(f"{self.path} holds files that are not a keyed table")
        definition = {
            "keys": self.keys,
            "sequence_by": self.sequence_by,
            "null_keys": self.null_keys,
            "schema": schema.toNullable().jsonValue(),
        }
        storage.get_or_create_metadata(
            self.spark, storage.join(self.path, _DEFINITION_FILE), lambda: definition
        )
        self._load_definition()

    def _load_definition(self) -> bool:
        if self._schema is None and (
            definition := storage.read_metadata(
                self.spark, storage.join(self.path, _DEFINITION_FILE)
            )
        ):
            if set(definition["keys"]) != set(self.keys):
                raise ValueError(
                    f"the table at {self.path} is keyed by {definition['keys']}, not by {self.keys}"
                )
            self.sequence_by = tuple(definition["sequence_by"])
            self.null_keys = definition["null_keys"]
            self._schema = StructType.fromJson(definition["schema"])
        return self._schema is not None

    def _commit(self, df: DataFrame, segment: _Segment) -> None:
        options = dict(self.options)
        if self._bucket is not None:
            df = df.withColumn(_BUCKET, self._bucket.cast("long"))
            df = df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)
            options.setdefault("parquet.block.size", _BUCKETED_GROUP_BYTES)
        write_parquet = df.write.options(**options).parquet
        self._written[segment] = storage.commit_folder(
            self.spark, self._folder(segment), write_parquet
        )

    def _supersede(self, df: DataFrame, segment: _Segment) -> None:
        """Commit a segment that supersedes earlier ones.

        Superseded segments written by this instance are deleted on the next call, giving readers time to finish.
        """
        superseded = [
            written for written in self._written if written.first >= segment.first
        ]
        self._commit(df, segment)
        for folder in self._superseded:
            folder.remove()
        self._superseded = [self._written.pop(written) for written in superseded]

    def _folder(self, segment: _Segment) -> str:
        return storage.join(self.path, segment.name)


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return a hash bucket expression for keys with no ordered access pattern, such as locations or digests."""
    return F.pmod(F.xxhash64(*map(named, keys)), F.lit(1 << 16))
