"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. For each bit, a naive Bayes classifier on hashed byte n-grams separates languages with the
bit set from the rest. A text is assigned the codeword with the lowest loss against the classifiers' margins, weighting
each bit by its reliability for that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    RaggedArray,
    buckets,
    byte_ngrams,
    add_boundary_markers,
    utf8_bytes,
)
from feedworks.llm.documents import annotate, partial_counts
from feedworks.scratch import pin

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)

# Bounds the size of the broadcast model. A column with more distinct labels than this can't be a language column.
MAX_LANGUAGES = 10_000

_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """``codewords`` (1 or -1) and ``reliability`` have a row per language, and ``weights`` has a row per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def fit(docs: DataFrame, bucket_bits: int = 16) -> LanguageModel:
    """Train a model in two passes over the rows whose ``lang`` is not null and whose ``text`` contains a letter."""
    labelled = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    counts = partial_counts(
        labelled, partial(_ngram_buckets, bits=bucket_bits), F.col("lang")
    )
    counts = pin(counts.groupBy("label", "key").agg(F.sum("count").alias("count")))
    totals = dict(
        sorted(counts.groupBy("label").sum("count").limit(MAX_LANGUAGES + 1).collect())
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    codebook = generate_codewords(len(totals))
    if len(totals) < 2:
        return LanguageModel(
            list(totals),
            codebook,
            np.ones(codebook.shape),
            np.zeros((1, 1 << bucket_bits), np.float32),
        )
    weights = _fit_bit_classifiers(counts, totals, codebook, bucket_bits)
    return LanguageModel(
        list(totals),
        codebook,
        _compute_reliability(labelled, list(totals), codebook, weights),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``accepted`` to each row, based only on its text.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; ties go to the language that
    sorts first. It is accepted if it is unambiguous and the text contains a letter. Null texts and texts without a
    letter are labelled ``und`` with a score of 0, as are all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> dict:
        languages, codebook, reliability, weights = broadcast_model.value
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        # Pad with two zero columns, for "und" and for the second-best score when there are too few languages.
        scores = np.zeros((len(texts), len(languages) + 2))
        if languages:
            scores[has_letter, 2:] = _decode(
                _compute_margins(texts, weights), codebook, reliability
            )[has_letter]
        second_best, best = np.sort(scores)[:, -2:].T
        ambiguous = (best > 0) & (best - second_best < min_score_gap)
        predicted = pa.array([UNDETERMINED, UNDETERMINED, *languages]).take(
            scores.argmax(axis=1)
        )
        return {
            "lang_pred": predicted,
            "score": best,
            "ambiguous": ambiguous,
            "accepted": has_letter & ~ambiguous,
        }

    return annotate(
        docs,
        predict,
        "lang_pred string, score double, ambiguous boolean, accepted boolean",
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, or the best separated of several balanced random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced = np.tile(
        np.resize([1.0, -1.0], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced, axis=0) for _ in range(math.ceil(2000 / n_languages))
    )
    return min(
        candidates,
        key=lambda code: max((code[:i] @ code[i]).max() for i in range(1, n_languages)),
    ).astype(int)


def _ngram_buckets(texts: pa.Array, bits: int) -> RaggedArray:
    """Hash byte n-grams into buckets, after lower-casing and collapsing each run of ASCII non-letters to one space."""
    text_bytes = utf8_bytes(pc.utf8_lower(texts))
    letters = _LETTERS_ONLY.take(text_bytes.values)
    follows_letter = np.insert(letters != _SPACE, 0, False)
    follows_letter[text_bytes.offsets] = False
    keep_indices = np.flatnonzero((letters != _SPACE) | follows_letter[:-1])
    collapsed = RaggedArray(
        letters[keep_indices], np.searchsorted(keep_indices, text_bytes.offsets)
    )
    longest_ngrams = byte_ngrams(
        add_boundary_markers(collapsed, _SPACE, max(NGRAM_SIZES) - 1, _SPACE),
        max(NGRAM_SIZES),
    )
    bucket_ids = np.stack(
        [buckets(longest_ngrams.values & 256**size - 1, bits) for size in NGRAM_SIZES],
        axis=1,
    )
    return RaggedArray(bucket_ids.ravel(), longest_ngrams.offsets * len(NGRAM_SIZES))


def _fit_bit_classifiers(
    counts: DataFrame, totals: dict[str, int], codebook: np.ndarray, bucket_bits: int
) -> np.ndarray:
    """Return each classifier's log odds per bucket. Languages are weighted equally, regardless of text volume."""
    bits = range(codebook.shape[1])
    rows = [
        (language, total, (codeword > 0).tolist())
        for (language, total), codeword in zip(totals.items(), codebook)
    ]
    codebook_df = counts.sparkSession.createDataFrame(
        rows, "label string, total long, bits array<boolean>"
    )
    freq = F.col("count") / F.col("total")
    bit_aggs = [
        F.sum(freq * F.col("bits")[bit].cast("int")).alias(f"bit_{bit}") for bit in bits
    ]
    sums = (
        counts.join(F.broadcast(codebook_df), "label")
        .groupBy("key")
        .agg(F.sum(freq).alias("both"), *bit_aggs)
        .toArrow()
    )
    weights = np.zeros((len(bits), 1 << bucket_bits), np.float32)
    smoothing = 1 / weights.shape[1]
    for bit in bits:
        pos_sum = sums[f"bit_{bit}"].to_numpy()
        n_pos = (codebook[:, bit] > 0).sum()
        neg_mean = (sums["both"].to_numpy() - pos_sum) / (len(codebook) - n_pos)
        weights[bit, sums["key"].to_numpy()] = np.log(
            (pos_sum / n_pos + smoothing) / (neg_mean + smoothing)
        )
    return weights


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's log odds per bit, divided by sqrt(n-gram count) as overlapping n-grams aren't independent."""
    ngrams = _ngram_buckets(texts, weights.shape[1].bit_length() - 1)
    log_odds = np.stack(
        [ngrams.sums(bit_weights.take(ngrams.values)) for bit_weights in weights],
        axis=1,
    )
    return log_odds / np.sqrt(ngrams.sizes)[:, None]


def _compute_reliability(
    labelled: DataFrame, languages: list[str], codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each classifier's accuracy on each language's training texts, scaled to a mean of 1 per language."""
    broadcast_weights = labelled.sparkSession.sparkContext.broadcast(weights)

    def predict_bits(texts: pa.Array) -> dict:
        return {"bits": (_compute_margins(texts, broadcast_weights.value) > 0).tolist()}

    predictions_by_lang = annotate(
        labelled, predict_bits, "bits array<boolean>"
    ).groupBy("lang")
    pos_rates = [
        (F.count_if(F.col("bits")[bit]) + 1) / (F.count("*") + 2)
        for bit in range(codebook.shape[1])
    ]
    pos_rates = dict(predictions_by_lang.agg(F.array(*pos_rates)).collect())
    pos_rate_matrix = np.array([pos_rates[language] for language in languages])
    accuracy = np.where(codebook > 0, pos_rate_matrix, 1 - pos_rate_matrix)
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def _decode(
    margins: np.ndarray, codebook: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert the weighted logistic loss against each codeword into scores that sum to 1."""
    loss_if_set = np.logaddexp(0, -margins)
    loss_if_clear = np.logaddexp(0, margins)
    losses = (
        loss_if_set @ (reliability * (codebook > 0)).T
        + loss_if_clear @ (reliability * (codebook < 0)).T
    )
    likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)
