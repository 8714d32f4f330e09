"""Byte-level BPE encoding and decoding, for vocabularies in the JSON format of the tokenizers library.

Each short word is stored as a contiguous row of symbols, with a parallel row of merge ranks for adjacent pairs. A merge
step finds the lowest-ranked pair, merges it, and recomputes the neighboring ranks. Words with the same number of
symbols are processed as one matrix, then combined with the words that are one symbol shorter for the next step.
"""

import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    ragged_ranges,
    utf8_bytes,
)
from feedworks.llm.documents import annotate

# Scanning for the lowest rank takes quadratic time, so words longer than this many bytes use a heap instead.
SHORT_WORD_THRESHOLD = 64

_NO_MERGE = np.iinfo(np.int32).max

# Vocabularies represent printable bytes as themselves and map the other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Latin letters and common punctuation are already normalized, with the same case and category in all Unicode versions.
_NON_LATIN_PATTERN = regex.compile(r"[^\t-\r\x20-\x7e\xa0-\u024f\u2010-\u2027\u20ac]")
_DEFAULT_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def encode(
    docs: DataFrame, vocabulary_path: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle. Null and empty texts produce no tokens.

    Special tokens are not added, but any that appear in the text are encoded with their own ids. If ``packed``, the ids
    are stored as little-endian 32-bit integers in one binary value, matching the training shard format. If ``decoded``,
    a ``decoded`` column holds the text decoded from the ids.
    """
    get_codec = _broadcast_codec(docs.sparkSession, vocabulary_path)

    def encode_chunk(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts.to_pylist())
        id_lists = pa.ListArray.from_arrays(ids.offsets, ids.values)
        columns = {
            "token_ids": id_lists,
            "n_tokens": ids.sizes,
            "decoded": get_codec().decode(id_lists) if decoded else None,
        }
        if packed:
            columns["token_ids"] = [
                row.tobytes()
                for row in np.split(ids.values.astype("<u4"), ids.offsets[1:-1])
            ]
        return columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decoded else ''}"
    return annotate(docs, encode_chunk, schema)


def decode(
    spark: SparkSession, token_ids: Column | str, vocabulary_path: str
) -> Column:
    """Decode id arrays to text, keeping special tokens. Null and unknown ids are skipped; a null array stays null."""
    get_codec = _broadcast_codec(spark, vocabulary_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec().decode, batches)

    return decoded(token_ids)


def _broadcast_codec(spark: SparkSession, vocabulary_path: str):
    """Broadcast the vocabulary file and return a function that builds and caches its codec once per worker."""
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    _check_supported(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        model["type"] != "BPE"
        or not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("only byte-level BPE vocabularies are supported")
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    if any(unsupported) or (
        config["decoder"] and config["decoder"]["type"] != "ByteLevel"
    ):
        raise ValueError("the vocabulary uses an option that isn't supported")


class PreTokenizer:
    """Splits text into words. BPE merges never cross word boundaries.

    The vocabulary's normalizer and pre-tokenizer define the split. For Latin text with standard settings, a fast path
    uses a single regular expression to produce the same words several times faster.
    """

    def __init__(self, definition: str, config: dict):
        tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        *split_steps, byte_level = _get_component_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        self._lowers = {"type": "Lowercase"} in normalizers
        self._squeezes = collapse_whitespace in normalizers
        patterns = [_DEFAULT_SPLIT] if byte_level.get("use_regex", True) else []
        for step in split_steps:
            keeps_matches = (
                step["type"] == "Split"
                and step["invert"]
                and step["behavior"] == "Removed"
            )
            patterns.append(step["pattern"].get("Regex") if keeps_matches else None)
        has_simple_normalizers = all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in normalizers
        )
        use_fast_path = (
            has_simple_normalizers
            and len(patterns) == 1
            and patterns[0]
            and not byte_level["add_prefix_space"]
        )
        self._pattern = regex.compile(patterns[0]) if use_fast_path else None

    def words(self, text: str) -> list[str] | list[bytes]:
        if self._pattern and not _NON_LATIN_PATTERN.search(text):
            text = regex.sub(r"\s{2,}|[^\S ]", " ", text) if self._squeezes else text
            return self._pattern.findall(text.lower() if self._lowers else text)
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            word.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


class Codec:
    """Encodes and decodes batches of texts using lookup tables built from one vocabulary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._splitter = PreTokenizer(definition, config)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._pair_ranks = np.array([*self._rank_of.values(), _NO_MERGE], np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        byte_to_char = {
            byte: chr(codepoint) for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        } | {byte: chr(byte) for byte in _PRINTABLE}
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [vocab[byte_to_char[byte] + suffix] for byte in range(256)], np.int32
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self._separator = b"" if config["decoder"] else b" "
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self._special_ids).items()
        }
        if config["decoder"]:
            id_to_bytes |= {
                token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for token, token_id in vocab.items()
            }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: list[str]) -> RaggedArray:
        words = []
        word_counts = []
        special_ids_by_position = {}
        for text in texts:
            start = len(words)
            for index, segment in enumerate(self._splitter.specials.split(text)):
                if index % 2:
                    special_ids_by_position[len(words)] = self._special_ids[segment]
                # Use a one-byte word as a placeholder for each special token.
                words += ["."] if index % 2 else self._splitter.words(segment)
            word_counts.append(len(words) - start)
        dict_encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        unique_words = utf8_bytes(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        ids, token_counts = self._encode_words(unique_words)
        positions = ragged_ranges(
            unique_words.offsets[word_indices], token_counts[word_indices]
        )
        values = ids[positions.values]
        values[positions.offsets[list(special_ids_by_position)]] = list(
            special_ids_by_position.values()
        )
        return RaggedArray(values, positions.offsets[sizes_to_offsets(word_counts)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens) - 1)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        valid_tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets], tokens.drop_null()
        )
        joined = zip(
            pc.binary_join(valid_tokens, self._separator).to_pylist(),
            id_lists.is_valid().to_pylist(),
        )
        return pa.array(
            [
                text.decode(errors="replace") if valid else None
                for text, valid in joined
            ],
            pa.string(),
        )

    def _encode_words(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts. Each word's ids start at its original byte offset."""
        starts, lengths = words.offsets[:-1], words.sizes
        ids = self._byte_ids[words.values]
        token_counts = lengths.copy()
        ids[words.offsets[1:] - 1] = self._last_byte_ids[
            words.values[words.offsets[1:] - 1]
        ]
        for word_index in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            merged = self._merge_long(
                ids[
                    starts[word_index] : starts[word_index] + lengths[word_index]
                ].tolist()
            )
            (
                ids[starts[word_index] : starts[word_index] + len(merged)],
                token_counts[word_index],
            ) = merged, len(merged)
        max_width = min(lengths.max(initial=1), SHORT_WORD_THRESHOLD)
        rows = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = ids[starts[new_rows, None] + np.arange(width)]
            new_ranks = np.pad(
                self._ranks(new_symbols[:, :-1], new_symbols[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=_NO_MERGE,
            )
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])
            merge_positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(rows)), merge_positions] == _NO_MERGE
            (
                ids[starts[rows[done], None] + np.arange(width)],
                token_counts[rows[done]],
            ) = (symbols[done], width)
            rows = rows[~done]
            symbols, ranks = self._delete_boundaries(
                symbols[~done], ranks[~done], merge_positions[~done]
            )
        return ids, token_counts

    def _delete_boundaries(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``positions`` in each row. ``ranks[:, i]`` is the rank of symbols ``i`` and ``i + 1``."""
        rows = np.arange(len(symbols))
        width = symbols.shape[1] - 1
        symbols[rows, positions] = self._merged[ranks[rows, positions]]
        keep_mask = np.arange(width + 1) != positions[:, None] + 1
        symbols = symbols[keep_mask].reshape(len(rows), width)
        ranks = ranks[keep_mask].reshape(len(rows), width)
        ranks[rows, positions] = _NO_MERGE
        for left in (positions - 1, positions):
            in_bounds = (left >= 0) & (left < width - 1)
            row, left = rows[in_bounds], left[in_bounds]
            ranks[row, left] = self._ranks(symbols[row, left], symbols[row, left + 1])
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_index[left] == end:
                return None
            return self._rank_of.get(symbols[left] << 32 | symbols[next_index[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_index[left]
                symbols[left], symbols[right] = int(self._merged[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for position in (prev_index[left], left):
                    if (rank := get_pair_rank(position)) is not None:
                        heapq.heappush(heap, (rank, position))
        return [symbol for symbol in symbols if symbol is not None]
