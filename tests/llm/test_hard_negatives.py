"""Test hard negative mining against a brute-force scan that scores every row for every anchor."""

import math
from collections.abc import Iterable

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import frame
from tillwatch.llm.hard_negatives import (
    IndexConfig,
    VectorIndex,
    mine_hard_negatives,
    quantize_embeddings,
)
from tillwatch.llm.queries import SCHEMAS
from tillwatch.llm.rtree import Points, RTree, TopKSearch, compute_packing_order

SMALL_INDEX_CONFIG = IndexConfig(tree_components=400, block_components=900, leaf_size=4)


def reference_triplets(rows: Iterable[tuple], anchor_interval: int) -> list[tuple]:
    """Compute the expected triplets by brute force from (id, vector, label) rows with unique ids."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_interval == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ][:5]
            triplets += [
                (anchor_id, pos_id, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def collect_mined_triplets(
    spark, rows: list[tuple], index_config: IndexConfig = SMALL_INDEX_CONFIG
) -> list[tuple]:
    points = quantize_embeddings(
        with_conflicting_columns(frame(spark, SCHEMAS["embeddings"], rows))
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                points, F.col("id") % 10 == 0, packing=index_config
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "packing",
    [IndexConfig(), SMALL_INDEX_CONFIG],
    ids=["usual sizes", "many trees and blocks"],
)
def test_triplets_match_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, packing
):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-6, 7, (450, 4)) / 256 + 0.001).astype(np.float32).tolist()
    rows = [
        (i, vectors[0 if i % 3 == 0 else i], int(rng.integers(4)))
        for i in range(-30, 420)
    ]
    rows += [
        (500, None, 1),
        (510, vectors[1], None),
        (None, vectors[1], 1),
        (520, [], 1),
        (530, [0.0] * 4, 2),
    ]
    rows += [
        (540 + 10 * i, [1.0, invalid, 1.0, 1.0], 1)
        for i, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (600, [0.03125] * 6, 0),
        (610, [0.03125], 1),
        (620, vectors[2], 99),
        (2**63 - 1, vectors[0], 3),
    ]
    duplicates = [*rows[:40], (620, vectors[3], 100)]
    assert (
        collect_mined_triplets(spark, rows + duplicates, packing)
        == reference_triplets(rows, 10)
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [-1.0], 1), (2, [-1.0], 2)]]
)
def test_no_triplets_for_empty_input_no_anchors_or_negative_scores(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


def test_rejects_vectors_that_would_overflow_scores(spark):
    with pytest.raises(Exception, match="too large for whole-number scores"):
        collect_mined_triplets(spark, [(0, [1e30], 1)])


def test_duplicate_vectors_are_split_across_trees_of_bounded_size(spark):
    df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(IF(id % 3 = 0, 0.5, id), 1) AS embedding", "1 AS label"
    )
    sizes = [
        size
        for (size,) in VectorIndex(quantize_embeddings(df), SMALL_INDEX_CONFIG)
        .trees.select(F.size("ids"))
        .collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) <= 200


def search_and_verify(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> TopKSearch:
    """Run a top-3 search for the first ``len(low)`` vectors, assert that it matches a full scan, and return it."""
    ids = np.arange(len(vectors))
    labels = np.zeros(len(vectors), int)
    order = compute_packing_order(vectors, 16)
    search = TopKSearch(
        Points(ids[: len(low)], labels[: len(low)], vectors[: len(low)]),
        low,
        high,
        3,
        True,
    )
    RTree(Points(ids[order], labels, vectors[order]), 16).explore(search)
    expected = []
    for query, scores in enumerate(vectors[: len(low)] @ vectors.T):
        in_range = np.flatnonzero(
            (scores >= low[query]) & (scores <= high[query]) & (ids != query)
        )
        expected += [
            (query, i, scores[i])
            for i in sorted(in_range, key=lambda i: (-scores[i], i))[:3]
        ]
    assert list(zip(*search.found())) == expected
    return search


@pytest.mark.parametrize(
    "size",
    [2**6, 2**20, 2**29],
    ids=["single precision", "double precision", "whole numbers"],
)
def test_scores_are_exact_at_any_magnitude(size):
    vectors = size + np.random.default_rng(2).integers(-3, 4, (600, 3))
    median_scores = np.sort(vectors[:20] @ vectors.T)[:, 300]
    search_and_verify(vectors, median_scores - 1, median_scores)


def test_prunes_bounding_boxes_below_kth_score_or_outside_score_range():
    vectors = np.random.default_rng(3).integers(-1000, 1000, (16_000, 2))
    n_leaves = 1000
    unbounded = np.full(20, 2**62)
    assert (
        search_and_verify(vectors, -unbounded[:1], unbounded[:1]).leaves_read
        < 0.01 * n_leaves
    )
    assert (
        search_and_verify(vectors, np.full(20, 8_000), np.full(20, 10_000)).leaves_read
        < 0.1 * 20 * n_leaves
    )


def random_points(count: int, n_labels: int) -> Points:
    """Generate random points with enough dimensions that no bounding box can be pruned by score."""
    rng = np.random.default_rng(4)
    return Points(
        np.arange(count),
        rng.integers(n_labels, size=count),
        rng.integers(-40, 40, (count, 64)),
    )


def select_points(points: Points, indices: np.ndarray) -> Points:
    return Points(points.ids[indices], points.labels[indices], points.vectors[indices])


@pytest.mark.parametrize(("same_label", "most_read"), [(True, 0.11), (False, 0.91)])
def test_prunes_leaves_by_label_filter(same_label, most_read):
    points = random_points(8_000, 10)
    unbounded = np.full(30, 2**62)
    search = TopKSearch(
        select_points(points, np.arange(30)), -unbounded, unbounded, 5, same_label
    )
    RTree(
        select_points(points, compute_packing_order(points.vectors, 16, points.labels)),
        16,
    ).explore(search)
    for query, scores in enumerate(points.vectors[:30] @ points.vectors.T):
        candidates = np.flatnonzero(
            ((points.labels == points.labels[query]) == same_label)
            & (points.ids != query)
        )
        assert (
            search.ids[query].tolist()
            == sorted(candidates, key=lambda i: (-scores[i], i))[:5]
        )
    assert search.leaves_read < most_read * 30 * 500


def test_batched_score_ranges_match_separate_searches_and_read_each_leaf_once_per_query():
    points = random_points(2_000, 3)
    query_indices = np.array([0, 0, 0, 0, 0, 2, 3, 3])
    low = np.array([8_000, 8_000, -500, 9_000, 10**6, 0, 5, -9_000])
    high = np.array([10_000, 10_000, 0, 20_000, 10**7, 3_000, 4, -8_000])
    batched = TopKSearch(
        select_points(points, np.arange(4)), low, high, 5, False, query_indices
    )
    separate = TopKSearch(select_points(points, query_indices), low, high, 5, False)
    for search in (batched, separate):
        RTree(
            select_points(points, compute_packing_order(points.vectors, 16)), 16
        ).explore(search)
    assert list(zip(*batched.found())) == list(zip(*separate.found())) != []
    assert batched.leaves_read <= 3 * 125 < separate.leaves_read
