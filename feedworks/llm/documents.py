"""Helpers for running vectorised functions over documents and joining the results back to their rows."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedworks.functions.text import named
from feedworks.llm.arrays import RaggedArray
from feedworks.scratch import pin

# Approximate amount of text a task processes at a time. A single text that is longer is never split.
CHUNK_BYTES = 1 << 20

# IDs are hashed into this many buckets, which bounds the broadcast size regardless of the number of IDs.
_ID_HASH_BUCKETS = 1 << 22

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def identity_columns() -> list[Column]:
    """Return the columns that identify a document without carrying its text."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def document_key(text_hash: Column | str = "text_hash") -> Column:
    """Combine ``doc_id`` and ``text_hash`` into a single null-safe join key."""
    # A stored hash is nullable and a computed one isn't. Without coalesce, Spark would cast one side and reshuffle it.
    return F.named_struct(
        F.lit("doc_id"),
        F.col("doc_id"),
        F.lit("text_hash"),
        F.coalesce(text_hash, F.lit(0)),
    )


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Keep rows whose output from a row-wise ``operator`` satisfies ``condition``. The input columns are unchanged."""
    return (
        operator(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Drop the documents that have a row in ``identities``."""
    key_col = _unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, document_key(F.xxhash64("text")))
    return keyed.join(
        identities.select(document_key().alias(key_col)), key_col, "anti"
    ).drop(key_col)


def keep_one_per_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Keep one row per document key in ``identities``, breaking ties by a hash of the non-text columns.

    Each task deduplicates its partition before the shuffle, so heavily duplicated rows don't cause skew.
    """
    key_col = _unique_column_name(docs, "key")
    rank_col = _unique_column_name(docs, "place")
    tiebreak = F.to_json(F.struct(*map(named, docs.drop("text").columns)))
    keyed = docs.withColumn(key_col, document_key(F.xxhash64("text")))
    ranked = keyed.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(F.xxhash64(tiebreak))),
    )
    deduped = ranked.filter(F.col(rank_col) == 1)
    # Use an inner join, because the optimiser would push a semi join below the window function.
    return deduped.join(
        identities.select(document_key().alias(key_col)).distinct(), key_col
    ).drop(key_col, rank_col)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, pre-filtering by hash bucket to reduce the shuffle."""
    # Equal IDs have equal hashes only if they have the same type.
    if docs.select("doc_id").dtypes == ids.select("doc_id").dtypes:
        bucket_col = _unique_column_name(docs, "slot")
        bucket = F.pmod(F.hash("doc_id"), F.lit(_ID_HASH_BUCKETS))
        docs = docs.join(
            F.broadcast(ids.select(bucket.alias(bucket_col)).distinct()),
            bucket == F.col(bucket_col),
            "semi",
        )
    return docs.join(ids, "doc_id", "semi")


def sample_ids(ids: DataFrame, max_ids: int) -> DataFrame:
    """Materialise a deterministic sample: up to ``max_ids`` distinct ``doc_id`` values with the smallest hashes."""
    ids = ids.select("doc_id").dropna().distinct()
    id_hash = F.xxhash64("doc_id")
    # Pre-filter to about twice the sample size, so the sort stays small regardless of the input size.
    fraction = (2 * max_ids + 100) / max(ids.count(), 1)
    return pin(
        ids.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_ids)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB rather than 10,000 texts, unless the session already sets a byte limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *boundaries, len(texts)])
        if end > start
    )


def annotate(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle. ``compute`` returns them by name for each chunk of texts."""
    limit_arrow_batch_size(docs.sparkSession)
    return_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def compute_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for outputs in map(compute, iter_chunks(batch)):
                columns = [
                    pa.array(outputs[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    result = compute_annotations(sanitize_text())
    return docs.withColumns({name: result[name] for name in return_type.names})


def partial_counts(
    docs: DataFrame, extract_keys: Callable[[pa.Array], RaggedArray], label: Column
) -> DataFrame:
    """Count the 64-bit keys in each chunk of texts, grouped by ``label``, which must not be null.

    Returns partial counts as ``label``, ``key`` and ``count``, for the caller to aggregate.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_value in batch["label"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label_value))
                ):
                    keys, counts = pc.value_counts(
                        extract_keys(texts).values.view(np.int64)
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label_value, len(keys)),
                            "key": keys,
                            "count": counts,
                        }
                    )

    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(label.alias("label"), sanitize_text().alias("text"))
    return labelled.mapInArrow(
        count_keys, f"label {labelled.dtypes[0][1]}, key long, count long"
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
