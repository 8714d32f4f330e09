"""Tests for quality metrics against a reference implementation, and likelihood-ratio scoring on synthetic text."""

import math
import re
from collections import Counter

import pytest

from feedworks.llm import quality
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support import to_row_multiset, rows

LOW_QUALITY_TEXTS = [
    " ".join(f"{word}$$$" for word in generate_text(1).split()),
    " | ".join(generate_text(2).split()),
    " ".join(f"{word.upper()}!!" for word in generate_text(3).split()),
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_metrics_match_reference_with_empty_trusted_set(spark):
    text_at_threshold = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    corpus = [
        *edge_case_rows(),
        (1, text_at_threshold),
        (2, text_at_threshold.partition(" ")[2] + " x" * 9),
        (3, generate_text(3, 19)),
    ]
    docs = documents(spark, corpus, ["n_words", "kept", "trusted", "label", "key"])
    scored_df = quality.score_quality(docs, quality.fit(docs, docs.limit(0)))
    expected = [
        (
            row[0],
            *compute_expected_metrics(row[1]),
            not compute_expected_metrics(row[1])[-1],
            0.0,
        )
        for row in corpus
    ]
    assert rows(
        scored_df.select("doc_id", *quality.MEASURES, "base_failed", "kept", "score")
    ) == to_row_multiset(*expected)
    assert quality.score_quality(
        docs.limit(0), quality.fit(docs.limit(0), docs)
    ).isEmpty()


def test_rejects_low_quality_text_and_keeps_unlabelled_prose(spark):
    texts = [generate_text(seed, 200) for seed in range(60)] + LOW_QUALITY_TEXTS * 3
    docs = documents(spark, enumerate(texts))
    trusted_df = documents(spark, [(i % 30,) for i in range(60)])
    scored_df = quality.score_quality(docs, quality.fit(docs, trusted_df))
    assert rows(scored_df.select("doc_id", "base_failed", "kept")) == to_row_multiset(
        *[(doc_id, False, doc_id < 60) for doc_id in range(len(texts))]
    )


def test_score_equals_mean_log_likelihood_ratio(spark):
    texts = ["a b, a", "a c c", "d"]
    ngrams_by_doc = [
        ["a", "b", ",", "a", "^a", "ab", "b,", ",a"],
        ["a", "c", "c", "^a", "ac", "doubled"],
        ["d", "^d"],
    ]
    target_counts = Counter(ngrams_by_doc[0])
    raw_counts = Counter(sum(ngrams_by_doc, []))
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in ngrams_by_doc
    ]
    docs = documents(spark, enumerate(texts))
    scored_df = quality.score_quality(
        docs, quality.fit(docs, documents(spark, [(0,), (None,)]))
    )
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)
