"""Sum word or n-gram weights per document, using a weight table of any size.

Weights are looked up with a shuffle join. Two broadcast structures of bounded size keep most key occurrences out of
that join without affecting the sums: hot keys, which would skew the join, are looked up map-side, and a Bloom filter
drops keys that aren't in the table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import session, storage
from feedworks.llm.arrays import RaggedArray, buckets
from feedworks.llm.documents import annotate
from feedworks.scratch import new_folder, pin, scope

# Maximum number of keys to broadcast with their weights.
MAX_HOT_KEYS = 1 << 20

# Cap the Bloom filter at 2 ** 21 64-bit words (16 MB). Additional keys only raise the false positive rate.
_MAX_BLOOM_SIZE_BITS = 21

# Number of Bloom filter words in a 4 KB bitmap, the size that Spark aggregates.
_BLOCK_WORDS = 512

# Run the join in this many passes, so executors only hold one pass's shuffle files at a time.
NUM_PASSES = 3

# Approximate number of keys sampled to choose each pass's key range. The range bounds don't affect the sums.
_BOUNDS_SAMPLE_SIZE = 50_000


def low_disk_shuffle_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable skew join handling and shuffle file cleanup at the end of each query."""
    settings = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.skewJoin.enabled": True,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return session.overridden(spark, settings)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files."""
    with low_disk_shuffle_conf(df.sparkSession):
        return pin(df, folder)


def materialize_sorted_by_key(table: DataFrame, folder: str) -> DataFrame:
    """Write weights in small, key-sorted Parquet pages, enabling delta encoding and page skipping by key range."""
    conf = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        "parquet.page.row.count.limit": 4096,
    }
    with session.overridden(table.sparkSession, conf):
        return materialize(table.sortWithinPartitions("key"), folder)


def materialize_in_passes(
    build_part: Callable[[Column], DataFrame],
    hash_col: Column,
    n_passes: int,
    folder: str,
) -> DataFrame:
    """Materialize a table to ``folder`` in passes, keeping only one pass's shuffle files and scratch tables at a time.

    ``build_part`` takes a predicate that selects one hash partition of ``hash_col`` and returns that pass's rows.
    """
    parts = []
    for i in range(n_passes):
        with scope():
            parts.append(
                materialize(
                    build_part(F.pmod(hash_col, F.lit(n_passes)) == i),
                    storage.join(folder, str(i)),
                )
            )
    return reduce(DataFrame.union, parts)


def sum_weights(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], RaggedArray],
    table: DataFrame,
    passthrough_cols: Sequence[Column],
    max_hot_keys: int = MAX_HOT_KEYS,
    n_passes: int = NUM_PASSES,
    n_doc_batches: int = 1,
) -> DataFrame:
    """For each row of ``docs``, return ``passthrough_cols``, ``n_keys`` and the sum of each weight over its keys.

    ``table`` must be materialized, with a unique ``key``, its frequency in ``uses``, and weights in all other columns.
    Missing keys have zero weight. Raising ``n_passes`` (key ranges) or ``n_doc_batches`` reduces disk usage without
    changing the sums, but the table is shuffled once per document batch, and fully scanned in every pass unless it
    was written by :func:`materialize_sorted_by_key`.
    """
    weight_cols = [name for name in table.columns if name not in ("key", "uses")]
    is_hot = _is_hot_key(table, max_hot_keys)
    hot_table = table.filter(is_hot).drop("uses").toArrow()
    cold_table = table.filter(~is_hot).drop("uses")
    # Append a zero so that missing keys (index -1) get zero weight.
    hot_weights = {
        name: np.append(hot_table[name].to_numpy(), 0.0) for name in weight_cols
    }
    n_cold_keys = cold_table.count()
    lookup_data = (
        pd.Index(hot_table["key"].to_numpy()),
        hot_weights,
        _build_bloom_filter(cold_table, n_cold_keys),
    )
    bounds = _compute_range_bounds(cold_table, n_cold_keys, n_passes)
    # Store each pass's join keys in a separate column, so a pass only reads its own.
    request_cols = [f"requests_{i}" for i in range(len(bounds) + 1)]

    def look_up_map_side(broadcast_lookup: Broadcast, texts: pa.Array) -> dict:
        hot_index, weights, bloom_filter = broadcast_lookup.value
        keys = extract_keys(texts)
        values = keys.values.view(np.int64)
        hot_positions = hot_index.get_indexer(values)
        misses = np.flatnonzero(hot_positions < 0)
        word_idx, mask = _bloom_filter_bits(
            values[misses], len(bloom_filter).bit_length() - 1
        )
        candidates = misses[bloom_filter[word_idx] & mask == mask]
        pass_ids = np.searchsorted(bounds, values[candidates])
        results = {"n_keys": keys.sizes} | {
            name: keys.sums(weights[name][hot_positions]) for name in weight_cols
        }
        for i, column in enumerate(request_cols):
            positions = candidates[pass_ids == i]
            results[column] = pa.ListArray.from_arrays(
                np.searchsorted(positions, keys.offsets), values[positions]
            )
        return results

    fields = [
        "n_keys long",
        *(f"{column} array<long>" for column in request_cols),
        *(f"{name} double" for name in weight_cols),
    ]
    shards = dict(zip(request_cols, _split_by_key_range(cold_table, bounds)))

    def sum_doc_batch(in_batch: Column) -> DataFrame:
        doc_batch = (docs.filter(in_batch) if n_doc_batches > 1 else docs).select(
            *passthrough_cols, "text"
        )
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup_data)
        hot_sums = annotate(
            doc_batch, partial(look_up_map_side, broadcast_lookup), ", ".join(fields)
        ).drop("text")
        # Materialize to keep row ids stable across task retries. Dictionary encoding doesn't help with rare keys.
        with session.overridden(
            docs.sparkSession, {"parquet.enable.dictionary": False}
        ):
            hot_sums = materialize(
                hot_sums.withColumn("row", F.monotonically_increasing_id())
            )
        # Free the copy on each executor's disk, since the joins don't need the broadcast.
        broadcast_lookup.destroy()
        return (
            _add_lookup_weights(hot_sums, shards, weight_cols)
            if n_cold_keys
            else hot_sums.drop("row", *request_cols)
        )

    return materialize_in_passes(
        sum_doc_batch,
        F.xxhash64(*passthrough_cols),
        n_doc_batches,
        new_folder(docs.sparkSession, "sums"),
    )


def _compute_range_bounds(table: DataFrame, n_rows: int, n_ranges: int) -> np.ndarray:
    """Return boundary keys that split a table of ``n_rows`` rows into at most ``n_ranges`` similarly sized ranges."""
    sample = table.select("key").sample(
        min(_BOUNDS_SAMPLE_SIZE / max(n_rows, 1), 1.0), seed=0
    )
    quantiles = sample.agg(
        F.percentile_approx("key", [(i + 1) / n_ranges for i in range(n_ranges)], 1000)
    ).first()[0]
    return np.unique(np.array((quantiles or [])[:-1], np.int64))


def _split_by_key_range(table: DataFrame, bounds: np.ndarray) -> list[DataFrame]:
    """Split the table into key ranges, using ``bounds`` as inclusive upper bounds."""
    lower_filters = [F.lit(True), *(F.col("key") > bound for bound in bounds.tolist())]
    upper_filters = [*(F.col("key") <= bound for bound in bounds.tolist()), F.lit(True)]
    return [
        table.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def _add_lookup_weights(
    hot_sums: DataFrame, shards: Mapping[str, DataFrame], weight_cols: Sequence[str]
) -> DataFrame:
    """Add cold-key weights to each row's sums. ``shards`` maps each join key column to its weight table shard."""
    aggs = [F.sum(name).alias(name) for name in weight_cols]
    partial_sums = [
        materialize(
            hot_sums.select("row", F.explode(column).alias("key"))
            .join(shard, "key")
            .groupBy("row")
            .agg(*aggs)
        )
        for column, shard in shards.items()
    ]
    cold_sums = (
        reduce(DataFrame.union, partial_sums)
        .groupBy("row")
        .agg(F.struct(*aggs).alias("remote"))
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("remote")[name], F.lit(0.0))
        for name in weight_cols
    }
    return (
        hot_sums.drop(*shards)
        .join(cold_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "remote")
    )


def _is_hot_key(table: DataFrame, max_hot_keys: int) -> Column:
    """Return a predicate for up to ``max_hot_keys`` most frequent keys, using a power-of-two threshold on ``uses``."""
    histogram = (
        table.groupBy("uses").count().groupBy(F.length(F.bin("uses"))).sum("count")
    )
    cumulative_keys = 0
    for bit_length, n_keys in sorted(histogram.collect(), reverse=True):
        cumulative_keys += n_keys
        if cumulative_keys > max_hot_keys:
            return F.col("uses") >= 1 << bit_length
    return F.lit(True)


def _bloom_filter_bits(
    keys: np.ndarray, size_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the Bloom filter and the mask of its three bits within that word."""
    hashes = buckets(keys, size_bits + 18)
    return hashes >> 18, (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63)) | (
        1 << (hashes >> 12 & 63)
    )


def _build_bloom_filter(table: DataFrame, n_keys: int) -> np.ndarray:
    size_bits = min(
        max(n_keys // 4, _BLOCK_WORDS - 1).bit_length(), _MAX_BLOOM_SIZE_BITS
    )

    def build_partition_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(1 << size_bits, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                bitmap, *_bloom_filter_bits(batch["key"].to_numpy(), size_bits)
            )
        blocks = [block.tobytes() for block in bitmap.reshape(-1, _BLOCK_WORDS)]
        yield pa.record_batch({"block": np.arange(len(blocks)), "bits": blocks})

    keys = table.select("key").coalesce(
        table.sparkSession.sparkContext.defaultParallelism
    )
    grouped = keys.mapInArrow(
        build_partition_filter, "block long, bits binary"
    ).groupBy("block")
    with scope():
        merged = (
            materialize(grouped.agg(F.bitmap_or_agg("bits").alias("bits")))
            .toArrow()
            .sort_by("block")
        )
    return np.frombuffer(
        b"".join(merged["bits"].to_pylist()).ljust(8 << size_bits, b"\0"), np.int64
    )
