"""Tests for token counting and BPE against the reference SentencePiece and Hugging Face tokenizers."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from feedworks.llm import bpe
from feedworks.llm.corpus import BPE_VOCABULARY, SENTENCEPIECE_MODEL, get_tokenizer_path
from feedworks.llm.token_counts import count_tokens
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import to_row_multiset, get_physical_plan, rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\N{LOWER ONE EIGHTH BLOCK}",
    "a",
    "the",
    "Á",
    "ā",
    "1",
    ".",
    "'s",
    "語",
    "<s>",
]


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


@pytest.fixture(scope="module", params=[BPE_VOCABULARY, "byte_bpe_50k.json"])
def vocabulary(request):
    path = get_tokenizer_path(request.param)
    return (
        path,
        tokenizers.Tokenizer.from_file(path),
        bpe.Codec(Path(path).read_text(encoding="utf-8")),
    )


def assert_matches_reference_tokenizer(vocabulary, texts):
    _, reference_tokenizer, codec = vocabulary
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    token_ids = codec.encode(texts)
    token_id_lists = pa.ListArray.from_arrays(token_ids.offsets, token_ids.values)
    assert token_id_lists.to_pylist() == expected
    assert codec.decode(token_id_lists).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "tiers", [{}, {"table_bits": 2, "cache_entries": 3}, {"sample_docs": 0}]
)
def test_token_counts_match_reference_across_cache_configs(spark, tiers):
    path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    corpus = [*edge_case_rows(), *enumerate(generate_random_texts(1500))]
    counts_df = count_tokens(
        documents(spark, corpus, ["n_tokens", "key"]), path, **tiers
    )
    expected = [
        (
            row[0],
            len((row[1] or "").encode()),
            len(reference_tokenizer.encode(row[1] or "")),
        )
        for row in corpus
    ]
    assert rows(counts_df.select("doc_id", "n_bytes", "n_tokens")) == to_row_multiset(
        *expected
    )


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark):
    docs = spark.range(5).select(
        F.col("id").alias("doc_id"),
        F.lit(b"bad \xff byte").cast("string").alias("text"),
    )
    counts_df = count_tokens(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and counts_df.first().n_bytes == 12
    )
    assert count_tokens(
        docs.limit(0), get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).isEmpty()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(strategies.text(max_size=60), max_size=8))
def test_bpe_matches_reference_on_arbitrary_text(vocabulary, texts):
    assert_matches_reference_tokenizer(vocabulary, texts)


def test_bpe_matches_reference_across_low_code_points_and_word_lengths(vocabulary):
    code_point_cases = [
        f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}."
        for code_point in range(0x2200)
    ]
    letters = generate_text(1, 200).replace(" ", "").replace(".", "")
    word_length_cases = [
        text[:length]
        for length in range(1, 3 * bpe.SHORT_WORD_THRESHOLD)
        for text in (letters, "a" * 200, "!?" * 100)
    ]
    assert_matches_reference_tokenizer(
        vocabulary, [*code_point_cases, *word_length_cases, *generate_random_texts(500)]
    )


def test_dataframe_encode_and_decode_match_reference(spark, vocabulary):
    path, reference_tokenizer, _ = vocabulary
    docs = documents(spark, edge_case_rows(), ["token_ids", "decoded"])
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text, _ in edge_case_rows()
    ]
    expected_texts = reference_tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    packed_df = bpe.encode(docs, path, packed=True, decoded=True).select(
        "n_tokens", "token_ids", "decoded"
    )
    assert rows(packed_df) == to_row_multiset(
        *[
            (len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
            for ids, text in zip(expected_ids, expected_texts)
        ]
    )
    assert rows(
        bpe.encode(docs, path).select(bpe.decode(spark, "token_ids", path))
    ) == to_row_multiset(*zip(expected_texts))
    assert bpe.encode(docs.limit(0), path).isEmpty()


def test_decode_skips_invalid_token_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    token_ids_df = spark.createDataFrame(
        [([64, None, -5, 10**6, 65],), (None,), ([],), ([158],)], "ids array<int>"
    )
    decoded_df = token_ids_df.select(bpe.decode(spark, "ids", path))
    assert rows(decoded_df) == to_row_multiset(
        *zip(["ab", None, "", "\N{REPLACEMENT CHARACTER}"])
    )
