"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each branch of that decomposition has a context tree over the
preceding bytes, whose nodes count the observed zeros and ones. A node's weighted probability is the average of its
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. Both depend only on the
counts, not on observation order, so the trees are built by aggregation, one level at a time. A node has at most 256
children, so none of the joins has a hot key.

A node id is an integer: the context bytes (oldest most significant), then a byte holding a 1 and the bits decided so far.
"""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    RaggedArray,
    byte_ngrams,
    add_boundary_markers,
    utf8_bytes,
)
from feedworks.llm.documents import identity_columns, partial_counts
from feedworks.llm.weights import MAX_HOT_KEYS, materialize, sum_weights

# This byte never occurs in UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
BOUNDARY_BYTE = 0xFF


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = 3,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score every document with the trained model.

    Returns ``doc_id``, ``text_hash``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte``. The end-of-text marker
    is encoded as an extra byte, so empty and null texts also get a score. Training rows are not deduplicated. With no
    training data, every byte costs 8 bits. ``depth`` is the maximum context length in bytes.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be between 0 and 6")
    extract_ngrams = partial(_context_ngrams, depth=depth)
    counts = partial_counts(
        docs, extract_ngrams, F.coalesce(is_training, F.lit(False))
    ).groupBy("key")
    # N-grams unseen in training get nodes with zero counts, which predict a probability of 0.5.
    ngrams = materialize(
        counts.agg(
            F.sum("count").alias("uses"),
            _sum_if(F.col("label"), "count").alias("learned"),
        )
    )
    decisions = _explode_bit_decisions(ngrams)
    predictions = _mix_leaf_probabilities(_compute_node_weights(decisions, depth))
    bit_log_prob = F.log10(
        F.when(F.col("is_one"), F.col("p_one")).otherwise(F.col("p_zero"))
    )
    ngram_log_probs = (
        decisions.join(predictions, "node")
        .groupBy("key", "uses")
        .agg(F.sum(bit_log_prob).alias("log10_probability"))
    )
    return sum_weights(
        docs,
        extract_ngrams,
        materialize(ngram_log_probs),
        identity_columns(),
        max_hot_keys,
    ).select(
        "doc_id",
        "text_hash",
        (F.col("n_keys") - 1).alias("n_bytes"),
        "log10_probability",
        (-F.col("log10_probability") / math.log10(2) / F.col("n_keys")).alias(
            "bits_per_byte"
        ),
    )


def _context_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    return byte_ngrams(
        add_boundary_markers(utf8_bytes(texts), BOUNDARY_BYTE, depth, BOUNDARY_BYTE),
        depth + 1,
    )


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per bit of its last byte, with the bit's leaf node and value."""
    byte = F.col("key") % 256
    decisions = [
        F.struct(
            (F.col("key") - byte + F.shiftright(byte + 256, bit_index + 1)).alias(
                "node"
            ),
            (F.getbit(byte, F.lit(bit_index)) == 1).alias("is_one"),
        )
        for bit_index in range(8)
    ]
    return ngrams.select("*", F.inline(F.array(*decisions)))


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes at each depth, root first. ``own_share`` is the posterior weight of a node's KT estimate."""
    zeros = _sum_if(~F.col("is_one"), "learned")
    ones = _sum_if(F.col("is_one"), "learned")
    leaves = decisions.groupBy("node").agg(zeros.alias("zeros"), ones.alias("ones"))
    levels = [
        materialize(
            leaves.withColumns(
                {"log_weighted": _log_kt_estimate(), "own_share": F.lit(1.0)}
            )
        )
    ]
    log_kt = F.col("own")
    log_children = F.col("split")
    log_sum = F.greatest(log_kt, log_children) + F.log1p(
        F.exp(-F.abs(log_kt - log_children))
    )
    weight_columns = {
        "log_weighted": log_sum - math.log(2),
        "own_share": F.exp(log_kt - log_sum),
    }
    for child_depth in range(depth, 0, -1):
        parents = levels[0].groupBy(_parent(child_depth).alias("node"))
        sums = parents.sum("zeros", "ones", "log_weighted").toDF(
            "node", "zeros", "ones", "split"
        )
        levels.insert(
            0,
            materialize(
                sums.withColumn("own", _log_kt_estimate())
                .withColumns(weight_columns)
                .drop("own", "split")
            ),
        )
    return levels


def _mix_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's ``p_zero`` and ``p_one`` as a weighted mixture of the estimates on its path from the root."""
    weight = (
        F.col("undecided") * F.col("own_share") / (F.col("zeros") + F.col("ones") + 1)
    )
    mixture_columns = [
        "node",
        (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
        (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
        (F.col("undecided") * (1 - F.col("own_share"))).alias("undecided"),
    ]
    mixture = (
        levels[0]
        .withColumns(
            {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "undecided": F.lit(1.0)}
        )
        .select(mixture_columns)
    )
    for depth, level in enumerate(levels[1:], 1):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = (
            level.withColumn("parent", _parent(depth))
            .join(parents, "parent")
            .select(mixture_columns)
        )
    return mixture.drop("undecided")


def _parent(depth: int) -> Column:
    return F.col("node") % 256**depth


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def _log_kt_estimate() -> Column:
    """Return the natural logarithm of the Krichevsky-Trofimov probability of a node's bits."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Compute log-gamma using Stirling's series at ``x + 8`` (accurate to 11 decimals) and the gamma recurrence."""
    z = x + 8
    z_squared = z * z
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / z_squared) / z_squared) / z_squared
    ) / z
    rising_factorial = reduce(lambda acc, i: acc * (x + i), range(1, 8), x)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
