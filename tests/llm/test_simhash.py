"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedworks.llm import simhash
from feedworks.operators.graph import connected_components
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import to_row_multiset, rows


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return to_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def brute_force_groups(fingerprints, max_distance):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def flip_bits(value, positions):
    return to_int64(value ^ sum(1 << position for position in positions))


def test_golay_decoder_corrects_all_three_bit_errors():
    decoder = simhash.GolayDecoder()
    assert (np.bincount(decoder.indices(np.arange(1 << 23))) == 2048).all()
    error_masks = np.array(
        [
            sum(1 << position for position in positions)
            for positions in combinations(range(23), 3)
        ]
    )
    assert set(decoder.indices(error_masks)) == {0} and set(
        decoder.indices(error_masks ^ 0b110001110101)
    ) == {1}


@pytest.mark.parametrize("distance", [2, 4])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(1)
    decoder = simhash.GolayDecoder()
    bit_flips = list(combinations(range(64), 2)) + [
        rng.sample(range(64), distance) for _ in range(2000)
    ]
    for _ in range(10):
        base_fingerprint = to_int64(rng.getrandbits(64))
        base_keys = simhash.fuzzy_keys(np.array([base_fingerprint]), distance, decoder)[
            "key"
        ]
        neighbours = simhash.fuzzy_keys(
            np.array(
                [flip_bits(base_fingerprint, positions) for positions in bit_flips]
            ),
            distance,
            decoder,
        )
        assert len(base_keys) <= (16 if distance == 2 else 33)
        assert set(
            neighbours["fingerprint"][np.isin(neighbours["key"], base_keys)]
        ) == set(neighbours["fingerprint"])


@pytest.mark.parametrize(
    ("distance", "capacity"), [(2, 1000), (2, 4), (2, 0), (1, 2), (3, 4), (4, 4)]
)
def test_connected_components_match_brute_force_groups(spark, distance, capacity):
    rng = random.Random(distance)
    fingerprints = [to_int64(rng.getrandbits(64)) for _ in range(10)]
    for _ in range(200):
        fingerprints.append(
            flip_bits(
                rng.choice(fingerprints),
                rng.sample(range(64), rng.randint(0, distance + 1)),
            )
        )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    nodes_by_component = {}
    for node, component in connected_components(
        simhash.link_similar_fingerprints(fingerprints_df, distance, capacity)
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    expected = {
        frozenset(group)
        for group in brute_force_groups(fingerprints, distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    edges_df = simhash.link_similar_fingerprints(spark.range(2048).toDF("fingerprint"))
    assert (
        edges_df.count() < 2048 * 30
        and connected_components(edges_df).select("component").distinct().count() == 1
    )


@pytest.fixture
def corpus():
    base_text = generate_text(5, 2000)
    near_duplicate_rows = [
        (10 + i, f"{base_text} {'extra ' * i}", "aa") for i in range(6)
    ]
    return [
        *edge_case_rows(),
        *near_duplicate_rows,
        (3, base_text.upper(), "aa"),
        (None, base_text, "aa"),
        (None, generate_text(779), "aa"),
    ]


def test_assigns_fingerprint_and_min_doc_id_of_component(spark, corpus, at_any_size):
    fingerprints = [fingerprint(text) for _, text, _ in corpus]
    groups = brute_force_groups(fingerprints, 2)

    def get_min_doc_id(value):
        doc_ids = [
            row[0]
            for row, row_fingerprint in zip(corpus, fingerprints)
            if row_fingerprint in groups[value] and row[0] is not None
        ]
        return min(doc_ids, default=None)

    result_df = simhash.near_duplicates(
        documents(spark, corpus, ["fingerprint", "node", "component_id", "text_hash"])
    )
    expected = [
        (row[0], value, get_min_doc_id(value))
        for row, value in zip(corpus, fingerprints)
    ]
    assert rows(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == to_row_multiset(*expected)


def test_deduplicate_keeps_one_row_per_group(spark, corpus):
    docs = documents(spark, corpus, ["key", "place", "fingerprint"])
    groups = brute_force_groups([fingerprint(text) for _, text, _ in corpus], 2)
    deduplicated_df = simhash.deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    group_ids = sorted(
        min(groups[fingerprint(row.text)]) for row in deduplicated_df.collect()
    )
    assert group_ids == sorted(set(map(min, groups.values())))
    assert simhash.deduplicate(docs.limit(0)).isEmpty()
