"""Test context-tree weighting and the unigram baseline against their textbook definitions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.llm import context_trees, unigrams
from tests.llm.corpora import documents, edge_case_rows, generate_text


def iter_bit_decisions(text, depth):
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    ngram_counts = Counter(
        padded[start : start + depth + 1] for start in range(len(padded) - depth)
    )
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        yield from (
            (ngram[:-1], bits[:bit_index], int(bits[bit_index]), count)
            for bit_index in range(8)
        )


class ReferenceContextTree:
    """Reference model that scores a bit as the ratio of the training set's weighted probability with and without it."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = Counter()
        self.children = {}
        self.known = {}
        for context, branch, bit, count in (
            decision for text in texts for decision in iter_bit_decisions(text, depth)
        ):
            for start in range(depth + 1):
                self.counts[context[start:], branch, bit] += count
                if start:
                    self.children.setdefault((context[start:], branch), set()).add(
                        context[start - 1 :]
                    )

    def log_weighted(self, node, branch, extra=None):
        extra = extra if extra and extra[0].endswith(node) else None
        if (node, branch, extra) not in self.known:
            zeros, ones = (
                self.counts[node, branch, bit] + (extra is not None and extra[1] == bit)
                for bit in (0, 1)
            )
            log_p = (
                math.lgamma(zeros + 0.5)
                + math.lgamma(ones + 0.5)
                - math.lgamma(zeros + ones + 1)
                - math.log(math.pi)
            )
            if len(node) < self.depth:
                children = self.children.get((node, branch), set()) | (
                    {extra[0][-len(node) - 1 :]} if extra else set()
                )
                log_p_split = sum(
                    self.log_weighted(child, branch, extra) for child in children
                )
                log_p = (
                    max(log_p, log_p_split)
                    + math.log1p(math.exp(-abs(log_p - log_p_split)))
                    - math.log(2)
                )
            self.known[node, branch, extra] = log_p
        return self.known[node, branch, extra]

    def log10_probability(self, text):
        return sum(
            count
            * (
                self.log_weighted(b"", branch, (context, bit))
                - self.log_weighted(b"", branch)
            )
            for context, branch, bit, count in iter_bit_decisions(text, self.depth)
        ) / math.log(10)


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 2 == 0


@pytest.fixture
def corpus():
    return [
        *edge_case_rows(),
        *((doc_id, generate_text(doc_id), None) for doc_id in range(8)),
    ]


@pytest.mark.parametrize(("depth", "hot_keys"), [(3, 50), (0, 1000)])
def test_scores_match_reference_context_tree(spark, corpus, depth, hot_keys):
    tree = ReferenceContextTree(
        [text for doc_id, text, _ in corpus if is_training_doc(doc_id)], depth
    )
    docs_df = documents(
        spark, corpus, ["key", "row", "label", "log10_probability", "requests"]
    )
    scored_rows = context_trees.score_texts(
        docs_df, F.col("doc_id") % 2 == 0, depth, hot_keys
    ).collect()
    actual = sorted(
        (str(row.doc_id), row.n_bytes, row.log10_probability) for row in scored_rows
    )
    expected = sorted(
        (str(id_), len((text or "").encode()), tree.log10_probability(text))
        for id_, text, _ in corpus
    )
    assert actual == [(*row[:2], pytest.approx(row[2], rel=1e-6)) for row in expected]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = documents(spark, [(1, "abc"), (2, None)])
    scored_df = context_trees.score_texts(docs_df, F.lit(False), depth=1)
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])
    assert context_trees.score_texts(docs_df.limit(0), F.lit(True), depth=1).isEmpty()


@pytest.mark.parametrize("hot_keys", [0, 100, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(spark, corpus, hot_keys):
    doc_tokens = [
        [*(text or "").encode().lower().split(), None] for _, text, _ in corpus
    ]
    counts = Counter(
        token
        for row, tokens in zip(corpus, doc_tokens)
        if is_training_doc(row[0])
        for token in tokens
    )
    total = counts.total()
    expected = sorted(
        (str(row[0]), len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for row, tokens in zip(corpus, doc_tokens)
    )
    scored_df = unigrams.score_texts(
        documents(spark, corpus), F.col("doc_id") % 2 == 0, hot_keys
    ).drop("text_hash")
    actual = sorted((str(row[0]), *row[1:]) for row in scored_df.collect())
    assert actual == [(*row[:4], pytest.approx(row[4], rel=1e-9)) for row in expected]
