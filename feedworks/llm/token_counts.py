"""Exact SentencePiece token counts using a two-tier map-side lookup.

Pieces never span word boundaries, so a text's token count is the sum over its pre-tokens. Counts for frequent
pre-tokens are broadcast as a compact hash table. The rest are encoded locally and cached per worker. Pre-tokens are
never shuffled, and the table and caches only affect performance.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from feedworks.llm.arrays import RaggedArray, cut, distinct, hash_tokens, utf8_bytes
from feedworks.llm.documents import (
    annotate,
    limit_arrow_batch_size,
    iter_chunks,
    sanitize_text,
)

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Longer pre-tokens are too rare to be worth caching. The limit also ensures that a cached count fits in one byte.
_MAX_CACHED_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    model_path: str,
    table_bits: int = 19,
    sample_docs: int = 2_000,
    cache_entries: int = 500_000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to each row, excluding BOS and EOS tokens. Both are 0 for null or empty texts.

    The lookup table has ``2 ** table_bits`` nine-byte slots and is built from about ``sample_docs`` random documents.
    The model file is read on the driver.
    """
    model = Path(model_path).read_bytes()
    _check_additive(sentencepiece.SentencePieceProcessor(model_proto=model))
    table = _build_token_count_table(docs, model, table_bits, sample_docs)
    # Each worker deserializes a broadcast once, so the trailing dict is worker-local state that persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((model, *table, {}))

    def count_batch(texts: pa.Array) -> dict:
        proto, table_keys, table_counts, state = broadcast_state.value
        if not state:
            state.update(
                encoder=sentencepiece.SentencePieceProcessor(model_proto=proto),
                cache={},
            )
        data = utf8_bytes(texts)
        pre_tokens = _pre_tokenize(data)
        words, inverse_indices = distinct(pre_tokens.values)
        keys = hash_tokens(words)
        slots = keys % len(table_keys)
        counts = table_counts[slots].astype(np.int64)
        is_miss = table_keys[slots] != keys
        counts[is_miss] = _cached_token_counts(
            words[is_miss].tolist(), state["encoder"], state["cache"], cache_entries
        )
        return {
            "n_bytes": data.sizes,
            "n_tokens": pre_tokens.sums(counts[inverse_indices]),
        }

    return annotate(docs, count_batch, "n_bytes long, n_tokens long")


def _pre_tokenize(data: RaggedArray) -> RaggedArray:
    """Split on the first space after each word, unless it ends the text. The encoder restores it as a prefix."""
    is_separator = data.values == _SPACE
    # Pieces may be runs of spaces, and the space marker counts as a space. Matching only its last byte may skip a
    # split, which is safe.
    is_separator[1:] &= (data.values[:-1] != _SPACE) & (
        data.values[:-1] != _SPACE_MARK.encode()[-1]
    )
    non_empty = data.sizes > 0
    is_separator[data.offsets[:-1][non_empty]] = is_separator[
        data.offsets[1:][non_empty] - 1
    ] = False
    return cut(data, ~is_separator)


def _check_additive(encoder: sentencepiece.SentencePieceProcessor) -> None:
    pieces = encoder.id_to_piece(list(range(encoder.get_piece_size())))
    spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
    if spans_words or not encoder.encode("a", out_type=str)[0].startswith(_SPACE_MARK):
        raise ValueError(
            "the model must put a space before each text, and have no piece that spans words"
        )


def _build_token_count_table(
    docs: DataFrame, model: bytes, bits: int, sample_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pre-token hash and token count for each slot, keeping the most frequent pre-token on collision."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                words, inverse_indices = distinct(
                    _pre_tokenize(utf8_bytes(texts)).values
                )
                frequencies.update(
                    dict(zip(words, np.bincount(inverse_indices).tolist()))
                )
                if len(frequencies) > 2 << bits:
                    frequencies = Counter(dict(frequencies.most_common(1 << bits)))
        words = np.array(
            [
                word
                for word, _ in frequencies.most_common()
                if len(word) <= _MAX_CACHED_LENGTH
            ],
            object,
        )
        keys = hash_tokens(words)
        _, first_idx = np.unique(keys % (1 << bits), return_index=True)
        counts = _count_word_tokens(
            words[first_idx].tolist(),
            sentencepiece.SentencePieceProcessor(model_proto=model),
        )
        yield pa.record_batch(
            {
                "key": keys[first_idx].view(np.int64),
                "length": pa.array(counts, pa.int32()),
            }
        )

    limit_arrow_batch_size(docs.sparkSession)
    sample = docs.select(sanitize_text().alias("text")).sample(
        min(sample_docs / max(docs.count(), 1), 1.0), seed=0
    )
    entries = (
        sample.repartition(1)
        .mapInArrow(build_entries, "key long, length int")
        .toArrow()
    )
    keys = np.zeros(1 << bits, np.uint64)
    counts = np.zeros(1 << bits, np.uint8)
    entry_keys = entries["key"].to_numpy().view(np.uint64)
    keys[entry_keys % len(keys)], counts[entry_keys % len(keys)] = (
        entry_keys,
        entries["length"].to_numpy(),
    )
    return keys, counts


def _cached_token_counts(
    words: list[bytes],
    encoder: sentencepiece.SentencePieceProcessor,
    cache: dict[bytes, int],
    capacity: int,
) -> list[int]:
    misses = [word for word in words if word not in cache]
    new_counts = dict(zip(misses, _count_word_tokens(misses, encoder)))
    counts = [new_counts[word] if word in new_counts else cache[word] for word in words]
    if len(cache) + len(new_counts) > capacity:
        cache.clear()
    cache.update(
        item for item in new_counts.items() if len(item[0]) <= _MAX_CACHED_LENGTH
    )
    return counts


def _count_word_tokens(
    words: list[bytes], encoder: sentencepiece.SentencePieceProcessor
) -> list[int]:
    return list(map(len, encoder.encode(words, num_threads=1))) if words else []
