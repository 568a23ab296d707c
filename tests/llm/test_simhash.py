"""Tests for SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    sort_by_repr,
    words,
)
from tests.support import frame
from tillwatch.llm.simhash import (
    SimHash,
    build_block_masks,
    find_near_duplicate_edges,
    find_near_duplicate_groups,
)


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 * (bits >= 2**63)


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_brute_force(spark):
    rows, tokens = [], words(500, 0)
    for i in range(40):
        tokens[i * 11] = f"edit{i}"
        rows += [(100 - i, " ".join(tokens)), (200 + i, " ".join(words(i, i)))]
    rows += [(1, rows[0][1].replace("a", "A").replace(" ", "\t\n")), *EDGE_CASE_ROWS]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    groups = reference_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(group: frozenset[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in group and doc_id is not None
            ),
            default=None,
        )

    actual = collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert sort_by_repr(tuple(row.values()) for row in actual) == sort_by_repr(
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in fingerprints
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 23)]
    fingerprints = {
        to_signed_int64(
            base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, 7))
        )
        for _ in range(400)
    }
    edges = find_near_duplicate_edges(
        frame(spark, "fingerprint long", zip(fingerprints)), SimHash(max_bucket=32)
    ).collect()
    expected = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints) / 2
    assert reference_components(fingerprints, edges) == expected


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (100_000, 5), (10**7, 15), (3 * 10**10, 70)]
)
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(count, tables):
    masks = build_block_masks(count, 4)
    rng = random.Random(2)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
