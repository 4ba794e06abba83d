import random

import numpy as np
import pytest
import xxhash

from lotcast.llm.components import connected_components
from lotcast.llm.golay import find_nearby_codewords
from lotcast.llm.jobs import near_duplicate_groups
from lotcast.llm.simhash import (
    compute_bucket_keys,
    drop_near_duplicates,
    find_fingerprint_edges,
    compute_majority_bits,
    find_near_duplicates,
)
from lotcast.llm.xxh64 import hash_byte_ranges
from tests.helpers import make_df, read_input_rows
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_retained_docs,
    documents,
    spaced_words,
)


def reference_simhash(text):
    words = spaced_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def union_find_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 7, 80])
def test_byte_range_hashes_match_xxhash_library(size, seed):
    data = random.Random(size).randbytes(size)
    starts, ends = np.triu_indices(size + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends, strict=True)
    ]
    assert hash_byte_ranges(data, starts, ends, seed).tolist() == expected


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([[], []], [0, 0]),
        ([[0b011, 0b110], [], [0b011, 0b110, 0b100], []], [0b010, 0, 0b110, 0]),
        ([[2**64 - 1] * size for size in (255, 256, 70_000)], [2**64 - 1] * 3),
        (
            [[1], [2**63] * 300 + [2**8] * 300, [2**63] * 301 + [2**8] * 300],
            [1, 0, 2**63],
        ),
    ],
    ids=["no hashes", "ties", "more than a byte holds", "ties across runs"],
)
def test_fingerprint_bit_requires_strict_majority(groups, expected):
    hashes = np.array([value for group in groups for value in group], np.uint64)
    assert (
        compute_majority_bits(hashes, np.cumsum([0, *map(len, groups)])).tolist()
        == expected
    )


def test_golay_code_is_perfect():
    codewords = np.sort(find_nearby_codewords(np.arange(1 << 16)), axis=1)
    distinct_counts = 1 + (np.diff(codewords) != 0).sum(axis=1)
    # Of every 2,048 words, 1 + 23 + 253 are within Hamming distance 2 of a codeword and 1,771 are at distance 3.
    assert np.bincount(distinct_counts).tolist() == [
        0,
        277 * 32,
        0,
        0,
        0,
        0,
        1_771 * 32,
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_fingerprints_within_max_distance_share_bucket_key(max_distance):
    rng = np.random.default_rng(max_distance)
    originals = rng.integers(-(2**63), 2**63, 4_000)
    perturbed = originals ^ np.bitwise_xor.reduce(
        np.int64(1) << rng.integers(0, 64, (max_distance, len(originals)))
    )
    key_pairs = zip(
        compute_bucket_keys(originals, max_distance).tolist(),
        compute_bucket_keys(perturbed, max_distance).tolist(),
        strict=True,
    )
    assert not any(
        set(original_keys).isdisjoint(perturbed_keys)
        for original_keys, perturbed_keys in key_pairs
    )


@pytest.mark.parametrize(
    "max_distance, max_paired", [(2, 10_000), (2, 4), (1, 1), (3, 40)]
)
def test_fingerprint_edges_give_same_components_as_brute_force(
    spark, max_distance, max_paired
):
    rng, values = random.Random(3), [0, -1, 0x1234_5678_9ABC_DEF0]
    while len(values) < 300:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        values = list({*values, rng.choice(values) ^ flip_mask})
    fingerprints_df = make_df(
        spark, "fingerprint BIGINT", [(value,) for value in values]
    )
    edges = find_fingerprint_edges(fingerprints_df, max_distance, max_paired).collect()
    brute_force_edges = [
        (left, right)
        for left in values
        for right in values
        if distance(left, right) <= max_distance
    ]
    assert union_find_roots(values, edges) == union_find_roots(
        values, brute_force_edges
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = dict(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (907, f"{VERY_LONG_TEXT} more")]
    docs = documents(spark, rows)
    result = find_near_duplicates(docs).collect()
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, row.fingerprint % 2**64) for row in result), key=repr
    ) == sorted(expected, key=repr)
    assert {
        (row.component_id, row.group_size) for row in result if row.fingerprint == 0
    } == {(900, 4)}
    dropped = [(901, ""), (902, " \t\n"), (None, None), rows[-1]]
    assert_retained_docs(
        drop_near_duplicates(docs), docs, list(set(rows) - set(dropped))
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_comparison(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_input_rows(sample_dir, "documents")
    }
    roots = union_find_roots(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        row[:3] for row in near_duplicate_groups(spark, sample_dir).collect()
    ) == sorted(expected)
