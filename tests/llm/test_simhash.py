"""Test SimHash fingerprints, fuzzy keys and connected components against their definitions and brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shiprisk.llm import queries
from shiprisk.llm.components import connected_components
from shiprisk.llm.golay import covering_layouts, build_fuzzy_keys, find_nearby_codewords
from shiprisk.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_spanning_edges,
)
from shiprisk.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_edge_case_records,
    generate_text,
    read_texts_by_id,
    add_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_same_rows,
    rows,
    session_settings,
)


def fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def group_by_hamming_distance(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return groups(fingerprints, edges)


def expected_components(records, shingle_size=3, max_distance=3):
    doc_hashes = [(doc_id, fingerprint(text, shingle_size)) for doc_id, text in records]
    component_by_hash = group_by_hamming_distance(
        [simhash for _, simhash in doc_hashes], max_distance
    )
    for doc_id, simhash in doc_hashes:
        yield doc_id, simhash, min(
            (
                n
                for n, other in doc_hashes
                if other in component_by_hash[simhash] and n is not None
            ),
            default=None,
        )


def perturb_text(text, seed):
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_each_segment_maps_to_one_or_six_codewords():
    segment_indices, codeword_indices = find_nearby_codewords(
        np.arange(1 << 11) | 0xABC << 11
    )
    assert np.bincount(np.bincount(segment_indices)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]
    assert len(set(zip(segment_indices, codeword_indices, strict=True))) == len(
        segment_indices
    )


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    base = random.Random(seed).getrandbits(64)
    layouts = covering_layouts(3)
    flip_masks = (
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(64), count)
    )
    neighbors = np.array([to_signed_int64(base ^ mask) for mask in flip_masks])
    keys, fingerprints = build_fuzzy_keys(neighbors, layouts)
    assert set(
        fingerprints[
            np.isin(
                keys, build_fuzzy_keys(np.array([to_signed_int64(base)]), layouts)[0]
            )
        ]
    ) == set(neighbors)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = build_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000), covering_layouts(3)
    )
    assert len(keys) - len(np.unique(keys)) < 20
    with pytest.raises(ValueError, match="bit distance"):
        covering_layouts(7)


@pytest.mark.parametrize(("size", "distance"), [(3, 3), (5, 6)])
def test_components_match_brute_force_for_edge_case_rows(spark, size, distance):
    originals = [generate_text(seed, 250) for seed in range(6)]
    near_duplicates = [
        perturb_text(text, seed) for text in originals for seed in range(12)
    ]
    records = make_edge_case_records(
        LONG_TEXT,
        perturb_text(LONG_TEXT, 0),
        "a b c d",
        "TWO\nWORDS",
        *near_duplicates,
        *originals,
    )
    docs = add_conflicting_columns(
        documents(spark, records), "fingerprint", "key", "component_id"
    )
    expected = [
        (n, to_signed_int64(simhash), component_id)
        for n, simhash, component_id in expected_components(records, size, distance)
    ]
    assert (
        len({simhash for _, simhash, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 20
    )
    assert_same_rows(
        rows(find_near_duplicate_components(docs, size, distance)), expected
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    fingerprints = list(
        {
            to_signed_int64(0xF123_4567_89AB_CDEF ^ rng.getrandbits(21))
            for _ in range(600)
        }
    )
    fingerprints += [
        to_signed_int64(base ^ mask)
        for base in (rng.getrandbits(64) for _ in range(20))
        for mask in (0, 0x10101)
    ]
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        edges = rows(
            find_spanning_edges(
                create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
                3,
                max_bucket=32,
            )
        )
    assert groups(fingerprints, edges) == group_by_hamming_distance(fingerprints)
    assert 100 < len(set(group_by_hamming_distance(fingerprints).values())) < 550


def test_finds_components_of_path_and_star_graphs_split_across_tasks(spark):
    edges = [
        *((n, n + 1) for n in range(-40, 40)),
        *((1000, n) for n in range(500, 560)),
        (7000, 7001),
        (7001, 7000),
    ]
    component_by_node = dict(
        rows(
            connected_components(
                create_local_df(spark, edges, "a bigint, b bigint"), links_per_task=30
            )
        )
    )
    assert groups(component_by_node, component_by_node.items()) == groups(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(component_by_node.values())) == 3


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    records = [
        (3, text),
        (2, perturb_text(text, 1)),
        (2, perturb_text(text, 1)),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, other_text),
    ]
    docs = add_conflicting_columns(documents(spark, records), "stays", "copies")
    docs = docs.select("stays", "text", "doc_id", "copies")
    expected = [
        ("clash", text, doc_id, "clash")
        for doc_id, text in (records[n] for n in (1, 3, 4, 6))
    ]
    assert_same_rows(rows(drop_near_duplicates(docs)), expected)
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_components_match_brute_force_on_sample_corpus(spark, small_data):
    expected = [
        (n, f"{simhash:016x}", component_id)
        for n, simhash, component_id in expected_components(
            read_texts_by_id(small_data).items()
        )
    ]
    assert_same_rows(rows(queries.simhash_components(spark, small_data)), expected)
