"""Quality filtering with heuristic checks followed by a hashed n-gram likelihood ratio (Xie et al., 2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets models trusted text,
and another the whole corpus. A document's score is the mean log ratio over its n-grams, so it is independent of
length: near zero for typical text, and well below zero for n-grams that never occur in trusted text.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    WHITE_SPACE,
    WORD_PUNCT_BYTE_CLASSES,
    RaggedArray,
    buckets,
    tokenize_and_hash,
)
from feedworks.llm.documents import annotate, partial_counts, sample_ids

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit(
    docs: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = 14,
    max_trusted_docs: int = 100_000,
) -> np.ndarray:
    """Compute the log-likelihood ratio of each bucket in a single pass over ``docs``.

    The trusted distribution is fitted on up to ``max_trusted_docs`` documents from ``trusted_ids``. Both multinomials
    use the same smoothing, so low-count buckets have a ratio near one. With no trusted text, every ratio is exactly
    one. Avoid using many more buckets: the rare n-grams of a heavily duplicated text would no longer collide with
    others, and the text would be penalized just for being duplicated.
    """
    trusted_sample = F.broadcast(
        sample_ids(trusted_ids, max_trusted_docs).withColumn("trusted", F.lit(True))
    )
    labeled = docs.select("doc_id", "text").join(trusted_sample, "doc_id", "left")
    counts = partial_counts(
        labeled, partial(_ngram_buckets, bits=bucket_bits), F.col("trusted").isNotNull()
    )
    counts = counts.groupBy("label", "key").agg(F.sum("count").alias("count")).toArrow()
    other_counts, trusted_counts = count_matrix = np.zeros((2, 1 << bucket_bits))
    count_matrix[counts["label"].to_numpy().astype(int), counts["key"].to_numpy()] = (
        counts["count"].to_numpy()
    )
    corpus_counts = other_counts + trusted_counts
    return np.log1p(trusted_counts) - np.log1p(
        corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = -0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the quality metrics, ``base_failed``, the ``score`` under ``log_ratios`` and the ``kept`` flag to each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words covered by any repeated 8-word window.
    A text fails the base checks if it is too short or too repetitive; null and empty texts fail and score 0. A text
    that passes is kept if its score is at least ``min_score``.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batch(texts: pa.Array) -> dict:
        metrics = dict(
            zip(
                MEASURES,
                np.array([_compute_measures(text) for text in texts.to_pylist()]).T,
            )
        )
        n_words = metrics["n_words"]
        failed = (n_words < min_words) | (
            100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
        )
        ngrams = _ngram_buckets(texts, len(broadcast_ratios.value).bit_length() - 1)
        score = ngrams.sums(broadcast_ratios.value[ngrams.values]) / np.maximum(
            ngrams.sizes, 1
        )
        return metrics | {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }

    metrics_schema = ", ".join(f"{name} long" for name in MEASURES)
    return annotate(
        docs,
        score_batch,
        f"{metrics_schema}, base_failed boolean, kept boolean, score double",
    )


def _ngram_buckets(texts: pa.Array, bits: int) -> RaggedArray:
    """Return two hash buckets per token: one for the unigram and one for the bigram ending at that token.

    A bigram's hash is the difference of its token hashes, so all bigrams of two identical tokens share a bucket and
    consecutive repeats are detected even for rare words.
    """
    tokens = tokenize_and_hash(texts, WORD_PUNCT_BYTE_CLASSES)
    prev_hashes = np.insert(tokens.values, 0, 1)
    prev_hashes[tokens.offsets] = 1
    ngrams = np.stack([tokens.values, tokens.values - prev_hashes[:-1]], axis=1).ravel()
    return RaggedArray(buckets(ngrams, bits), 2 * tokens.offsets)


def _compute_measures(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars)) for chars in (WHITE_SPACE, SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    repeat_starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    return REPEAT_WINDOW + int(np.minimum(np.diff(repeat_starts), REPEAT_WINDOW).sum())
