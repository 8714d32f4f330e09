"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its one-bit neighbors yields either one or six codeword indices, and two words that differ in at
most two bits share an index: that of their midpoint (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into three segments, and a bucket key concatenates the indices of two or three of them. By
the pigeonhole principle, if up to four bits differ, the two closest segments together differ in at most two; if up to
two bits differ, all three segments can be used. That gives at most 16 keys of 36 bits, whose buckets contain only a
few unrelated fingerprints even among 10 ** 10.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.documents import annotate, identity_columns, keep_one_per_identity
from feedworks.operators.graph import with_groups
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin

SHINGLE_SEED = 42

# Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GOLAY_GENERATOR = 0b110001110101

# Bit offset and width of each segment. Segments are zero-padded to 23 bits at the low end.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits (0 to 4).

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the component's smallest id, null only if all
    its ids are null), ``component_size`` (including duplicate rows) and ``representative``, which marks the document
    with that id, breaking ties by smallest ``text_hash``. Texts with no words have fingerprint 0 and are linked like
    any other. Fingerprints are deduplicated before the search.
    """
    nodes = pin(
        with_fingerprints(docs, shingle_words).select(
            *identity_columns(), F.col("fingerprint").alias("node")
        )
    )
    edges = link_similar_fingerprints(
        nodes.select(F.col("node").alias("fingerprint")), max_distance, max_bucket_size
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    return with_groups(nodes, edges, sort_key).select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        F.col("group_size").alias("component_size"),
        sort_key.eqNullSafe(F.col("leader")).alias("representative"),
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns, even if the representative row is duplicated."""
    return keep_one_per_identity(
        docs,
        near_duplicates(docs, shingle_words, max_distance).filter("representative"),
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``, where each bit is set if over half of the XXH64 shingle hashes set it.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    return annotate(docs, fingerprint_batch, "fingerprint long")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges (``src``, ``dst``) that give the same connected components as all pairs within ``max_distance``.

    Buckets of up to ``max_bucket_size`` are self-joined and the candidate pairs verified. Larger buckets arise among
    near duplicates, and their members are linked in linear time instead. The threshold doesn't affect the components.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    decoder = GolayDecoder()

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance, decoder)
            )

    keyed = pin(
        fingerprints.select("fingerprint")
        .distinct()
        .mapInArrow(generate_keys, "fingerprint long, key long")
    )
    hot_keys = pin(
        keyed.groupBy("key").count().filter(F.col("count") > max_bucket_size)
    )
    keyed = enrich(keyed, hot_keys, ["key"])
    small_buckets = keyed.filter(F.col("count").isNull())
    left, right = (
        small_buckets.select("key", F.col("fingerprint").alias(endpoint))
        for endpoint in ("src", "dst")
    )
    is_match = (F.col("src") < F.col("dst")) & (
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    )
    skewed = keyed.filter(F.col("count").isNotNull()).select("fingerprint").distinct()
    return (
        left.join(right, "key")
        .filter(is_match)
        .drop("key")
        .unionByName(_link_at_midpoints(skewed, max_distance))
    )


class GolayDecoder:
    """Finds the nearest codeword by syndrome decoding. Each syndrome maps to one error pattern of up to three bits."""

    def __init__(self) -> None:
        error_patterns = np.array(_bit_masks(23, 3))
        self._high_syndromes = np.arange(1 << 12) << 11
        for shift in reversed(range(12)):
            self._high_syndromes ^= (self._high_syndromes >> shift + 11 & 1) * (
                _GOLAY_GENERATOR << shift
            )
        self._errors = error_patterns[np.argsort(self._syndromes(error_patterns))]

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return the 12 message bits of the codeword nearest to each 23-bit word."""
        return (words ^ self._errors[self._syndromes(words)]) >> 11

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._high_syndromes[words >> 11] ^ words & 0x7FF


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int, decoder: GolayDecoder
) -> dict[str, np.ndarray]:
    """Return one (``fingerprint``, ``key``) row per bucket key. Fingerprints within ``max_distance`` share a key."""
    segment_indices = []
    for offset, width in _SEGMENTS:
        segment = fingerprints >> offset & (1 << width) - 1
        segment_indices.append(
            decoder.indices(
                (segment[:, None] ^ np.array(_bit_masks(width, 1))) << 23 - width
            )
        )
    keys = []
    for table_id, selected in enumerate(
        combinations(segment_indices, 3 if max_distance <= 2 else 2)
    ):
        shifted = [
            indices << 12 * position for position, indices in enumerate(selected)
        ]
        base_key = (table_id << 36) + sum(indices[:, :1] for indices in shifted)
        # The midpoint is one bit away, so only one segment's codeword index can change at a time.
        keys += [base_key - indices[:, :1] + indices for indices in shifted]
    keys = np.sort(np.hstack(keys))
    is_first = np.diff(keys, prepend=-1) != 0
    return {
        "fingerprint": np.repeat(fingerprints, is_first.sum(axis=1)),
        "key": keys[is_first],
    }


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Partition fingerprints by raw (undecoded) midpoint and link each partition to a member near that midpoint.

    A partition only holds one midpoint's neighborhood: at most 65 fingerprints for distance 2, and 2,081 for 4.
    """
    masks = np.array(_bit_masks(64, (max_distance + 1) // 2), np.uint64).view(np.int64)
    masks_col = F.from_json(F.lit(str(masks.tolist())), "array<long>")
    exploded = fingerprints.select(
        F.col("fingerprint").alias("src"), F.explode(masks_col).alias("step")
    )
    midpoint_window = Window.partitionBy(F.col("src").bitwiseXOR(F.col("step")))
    representative = F.min(
        F.when(F.bit_count("step") <= max_distance // 2, F.col("src"))
    ).over(midpoint_window)
    return exploded.select("src", representative.alias("dst")).filter(
        F.col("src") != F.col("dst")
    )


def _bit_masks(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_set_bits`` bits set, starting with 0."""
    combos = (
        positions
        for n_bits in range(max_set_bits + 1)
        for positions in combinations(range(width), n_bits)
    )
    return [sum(1 << position for position in positions) for positions in combos]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )
