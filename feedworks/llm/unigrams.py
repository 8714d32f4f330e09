"""A unigram model with add-one smoothing, used as a baseline for other language-model scores."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    WORD_BYTE_CLASSES,
    RaggedArray,
    add_boundary_markers,
    tokenize_and_hash,
)
from feedworks.llm.documents import identity_columns, partial_counts
from feedworks.llm.weights import MAX_HOT_KEYS, materialize, sum_weights

_END_TOKEN = 0


def score_texts(
    docs: DataFrame, is_training: Column, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Fit the model on the documents where ``is_training`` is true, then score every document.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; null and empty texts have
    only the end token. Tokens are identified by 64-bit hashes. Returns ``doc_id``, ``text_hash``, ``n_tokens``,
    ``n_known``, ``train_tokens`` and ``log10_probability``, which is 0 if the training set is empty.
    """
    counts = partial_counts(docs.filter(is_training), _tokens, F.lit(True))
    counts = materialize(counts.groupBy("key").agg(F.sum("count").alias("uses")))
    train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")
    ).first()
    weights = counts.withColumns(
        {"log_count": F.log10(F.col("uses") + 1), "known": F.lit(1.0)}
    )
    return sum_weights(docs, _tokens, weights, identity_columns(), max_hot_keys).select(
        "doc_id",
        "text_hash",
        F.col("n_keys").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            - F.col("n_keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("log10_probability"),
    )


def _tokens(texts: pa.Array) -> RaggedArray:
    return add_boundary_markers(
        tokenize_and_hash(pc.ascii_lower(texts), WORD_BYTE_CLASSES),
        _END_TOKEN,
        0,
        _END_TOKEN,
    )
