"""Tests for SimHash fingerprints and their connected components, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    reference_connected_components,
    make_documents_df,
    make_edge_case_documents_df,
    make_random_text,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def all_pairs_components(fingerprints: list[int], max_distance: int) -> list[int]:
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


@given(st.text("aAZÉé \t\n\v\f\r\x1c\x85\xa0\U0001f600", max_size=60))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_fingerprint_counts_every_shingle_of_long_text():
    assert fingerprint(b"a " * 66_000 + b"b " * 70_000, 4) == fingerprint(b"b b b b", 4)


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(4, 20_000), (4, 6), (0, 20_000), (1, 6), (7, 20_000)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, slice_rows
):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, num_flips: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    variants = [
        flip_random_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    dense_cluster = [flip_random_bits(2**64 - 1, 6, bit_width=24) for _ in range(60)]
    fingerprints = sorted({0, *centres, *variants, *dense_cluster})
    index_by_node = {
        bits - (bits >> 63 << 64): n for n, bits in enumerate(fingerprints)
    }

    nodes_df = table(spark, [(node,) for node in index_by_node], "node long")
    edges = build_fingerprint_edges(
        nodes_df, SimHashSettings(max_distance=distance, slice_rows=slice_rows)
    ).collect()
    actual = reference_connected_components(
        len(fingerprints), [map(index_by_node.get, edge) for edge in edges]
    )
    assert actual == all_pairs_components(fingerprints, distance)


def test_finds_near_pairs_for_any_distribution_of_bit_flips_across_segments(spark):
    rng, segments, expected, fingerprints = (
        random.Random(2),
        [range(21), range(21, 42), range(42, 63)],
        set(),
        [],
    )
    for flip_counts in list(product(range(5), repeat=3))[1:] * 5:
        flipped_bits = [
            bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        ]
        centre = rng.getrandbits(63)
        fingerprints += [centre, centre ^ sum(1 << bit for bit in flipped_bits)]
        if len(flipped_bits) <= 4:
            expected.add(frozenset(fingerprints[-2:]))
    edges_df = build_fingerprint_edges(
        table(spark, [(node,) for node in fingerprints], "node long"), SimHashSettings()
    )
    assert set(map(frozenset, edges_df.collect())) == expected


@pytest.mark.parametrize(
    "free_bits", [range(21, 63), range(22, 63, 5)], ids=["unrelated", "tight"]
)
def test_large_buckets_preserve_connected_components(spark, free_bits):
    """The first segment varies in only one bit, and near-duplicate variants differ by two bits in each other segment."""
    rng = random.Random(1)
    centres = [
        sum(rng.getrandbits(1) << bit for bit in (3, *free_bits)) for _ in range(1_500)
    ]
    flipped_bits = (
        [*rng.sample(range(21, 42), 2), *rng.sample(range(42, 63), 2 + n % 2)]
        for n in range(400)
    )
    variants = [
        centre ^ sum(1 << bit for bit in bits)
        for centre, bits in zip(centres, flipped_bits)
    ]
    fingerprints = np.unique(centres + variants)

    nodes_df = table(spark, [(node,) for node in fingerprints.tolist()], "node long")
    edges = fingerprints.searchsorted(
        build_fingerprint_edges(nodes_df, SimHashSettings()).collect()
    )
    expected_edges = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    )
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(len(fingerprints), expected_edges)


def test_near_duplicates_share_component_with_original(spark):
    original = make_random_text(600, 1)
    texts = [
        make_random_text(600, 2),
        original.upper().replace("É", "é"),
        f"{original} one more",
        make_random_text(600, 3),
        *[original] * 5,
    ]
    rows = sorted(find_near_duplicates(make_documents_df(spark, texts)).collect())
    assert [row.component_id for row in rows] == [0, 1, 1, 3, 1, 1, 1, 1, 1]
    assert [row.component_size for row in rows[:3]] == [1, 7, 7]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    components_df = find_near_duplicates(docs).select("doc_id", "component_id")
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, None),
        (-8, -8),
        (9, 9),
    ]
    assert_same_rows(components_df, expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (4,), (5,), (5,), (None,), (-8,), (9,)]
    )
