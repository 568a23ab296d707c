"""An R-tree over integer vectors for top-k maximum inner product search within a score window.

The tree is bulk-loaded with sort-tile-recursive packing (Leutenegger et al., "STR", 1997), so each node's children are
contiguous and no pointers are needed. A node's bounding box bounds each coordinate's product with a query, and summing
those bounds gives an interval containing the score of every vector in the node. Each node also stores its label range.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

LEAF_SIZE = 256
FANOUT = 16


def compute_packing_order(
    vectors: np.ndarray, leaf_size: int = LEAF_SIZE, labels: np.ndarray | None = None
) -> np.ndarray:
    """Return the row indices in STR order, so that each run of ``leaf_size`` vectors forms a tile.

    Vectors are split into slabs along one axis, and each slab is tiled recursively along the remaining axes. With
    ``labels``, the top-level slabs are the full leaves of each label and the leaves that span a label boundary.
    """

    def split_tiles(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        n_leaves = math.ceil(len(rows) / leaf_size)
        if n_leaves <= 1 or axis == vectors.shape[1]:
            return [rows]
        slab_size = leaf_size * math.ceil(
            n_leaves / math.ceil(n_leaves ** (1 / (vectors.shape[1] - axis)))
        )
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
        return [
            tile
            for i in range(0, len(rows), slab_size)
            for tile in split_tiles(rows[i : i + slab_size], axis + 1)
        ]

    if labels is None:
        return np.concatenate(split_tiles(np.arange(len(vectors)), 0))
    cumulative_leaves = (
        np.cumsum(np.unique(labels, return_counts=True)[1])[:-1] / leaf_size
    )
    split_indices = leaf_size * np.union1d(
        np.floor(cumulative_leaves), np.ceil(cumulative_leaves)
    ).astype(np.int64)
    slabs = np.split(np.argsort(labels, kind="stable"), split_indices)
    return np.concatenate([tile for slab in slabs for tile in split_tiles(slab, 0)])


@dataclass(frozen=True)
class Points:
    """A matrix of row vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class TopKSearch:
    """Search state holding the top ``k`` points for each score window, ordered by descending score, then ascending id.

    ``query_indices`` maps each window to its query and must be ascending; by default each query has one window. A point
    qualifies if its score is in [``low``, ``high``], its id differs from the query's, and its label matches the query's
    (if ``same_label``) or differs from it (otherwise). Results from one tree improve pruning in the next.
    ``leaves_read`` counts each leaf read once per query.
    """

    def __init__(
        self,
        queries: Points,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
        query_indices: np.ndarray | None = None,
    ):
        self.queries = queries
        self.high = high
        self.same_label = same_label
        # Empty slots hold a sentinel score just below the window and the minimum id, so they never lose a tie-break.
        self.scores = np.repeat(low[:, None] - 1, k, axis=1)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).min)
        self.leaves_read = 0
        self._low = low
        self._query_of = np.arange(len(low)) if query_indices is None else query_indices

    def floor(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's minimum qualifying score. It is inclusive, as a tie with the kth may have a smaller id."""
        return np.maximum(self.scores[windows, -1], self._low[windows])

    def asking(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group the ascending ``windows`` by query, returning the distinct query indices and the group offsets."""
        group_starts = np.flatnonzero(np.diff(self._query_of[windows], prepend=-1))
        return self._query_of[windows[group_starts]], np.append(
            group_starts, len(windows)
        )

    def may_want(
        self, query_indices: np.ndarray, min_label: np.ndarray, max_label: np.ndarray
    ) -> np.ndarray:
        """Return whether each label range could contain a label that passes the corresponding query's filter."""
        query_labels = self.queries.labels[query_indices]
        if self.same_label:
            return (min_label <= query_labels) & (query_labels <= max_label)
        return (min_label != query_labels) | (max_label != query_labels)

    def offer(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k of their respective ``windows``. They must already be filtered by label."""
        kth_scores = self.scores[windows, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[windows, -1])
        )
        accepted = (
            is_better
            & (scores <= self.high[windows])
            & (ids != self.queries.ids[self._query_of[windows]])
        )
        updated = np.unique(windows[accepted])
        k = self.scores.shape[1]
        windows = np.append(windows[accepted], np.repeat(updated, k))
        ids = np.append(ids[accepted], self.ids[updated])
        scores = np.append(scores[accepted], self.scores[updated])
        order = np.lexsort((ids, -scores, windows))
        top_k = order[np.searchsorted(windows[order], updated)[:, None] + np.arange(k)]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, point id and score of every filled result slot."""
        is_filled = self.scores >= self._low[:, None]
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class RTree:
    """An R-tree over points that are already ordered by :func:`compute_packing_order`."""

    def __init__(self, points: Points, leaf_size: int = LEAF_SIZE):
        self._points, self._leaf_size = points, leaf_size
        self._boxes = _build_level_bounds(points.vectors, leaf_size)
        self._label_ranges = _build_level_bounds(points.labels, leaf_size)

    def explore(self, search: TopKSearch) -> None:
        """Traverse the tree best-first and update ``search`` with every point that may qualify.

        Windows are traversed as a batch, so each box is scored in one matrix product and only once per query. A box is
        pruned for a window if its score interval lies outside the window or strictly below the kth score, or if it has
        no qualifying label.
        """
        # Vectors are implicitly zero-padded, so dimensions present on only one side do not affect the score.
        n_dims = min(search.queries.vectors.shape[1], self._points.vectors.shape[1])
        max_abs = np.abs(np.concatenate(self._boxes[-1])).max(axis=0)[:n_dims]
        dtype = _select_exact_dtype(
            (np.abs(search.queries.vectors[:, :n_dims]) @ max_abs).max()
        )
        queries = search.queries.vectors[:, :n_dims].astype(dtype)
        positive_part = np.maximum(queries, 0)
        negative_part = np.minimum(queries, 0)

        heap = [(0, len(self._boxes), 0, np.arange(len(search.high)), search.high)]
        while heap:
            _, level, node, active, max_scores = heapq.heappop(heap)
            active = active[max_scores >= search.floor(active)]
            if len(active) == 0:
                continue
            if level == 0:
                self._read_leaf(node, search, active, queries)
                continue
            (query_idx, offsets), children = search.asking(active), slice(
                node * FANOUT, (node + 1) * FANOUT
            )
            lower, upper = (
                corner[children, :n_dims].astype(dtype).T
                for corner in self._boxes[level - 1]
            )
            labels = (end[children] for end in self._label_ranges[level - 1])
            groups = offsets_to_parent_indices(offsets)
            max_scores = (
                positive_part[query_idx] @ upper + negative_part[query_idx] @ lower
            ).astype(np.int64)[groups]
            min_scores = (
                positive_part[query_idx] @ lower + negative_part[query_idx] @ upper
            ).astype(np.int64)[groups]
            should_visit = (max_scores >= search.floor(active)[:, None]) & (
                min_scores <= search.high[active, None]
            )
            should_visit &= search.may_want(query_idx[:, None], *labels)[groups]
            for child in np.flatnonzero(should_visit.any(axis=0)):
                bounds = max_scores[should_visit[:, child], child]
                entry = (
                    -bounds.max(),
                    level - 1,
                    children.start + child,
                    active[should_visit[:, child]],
                    bounds,
                )
                heapq.heappush(heap, entry)

    def _read_leaf(
        self, leaf: int, search: TopKSearch, active: np.ndarray, queries: np.ndarray
    ) -> None:
        """Score a leaf once per query and submit the points within the overall range of its ``active`` windows."""
        (query_idx, offsets), rows = search.asking(active), slice(
            leaf * self._leaf_size, (leaf + 1) * self._leaf_size
        )
        scores = (
            queries[query_idx]
            @ self._points.vectors[rows, : queries.shape[1]].astype(queries.dtype).T
        )
        min_scores = np.minimum.reduceat(search.floor(active), offsets[:-1]).astype(
            queries.dtype
        )
        max_scores = np.maximum.reduceat(search.high[active], offsets[:-1]).astype(
            queries.dtype
        )
        groups, point_idx = np.divmod(
            np.flatnonzero(scores >= min_scores[:, None]), scores.shape[1]
        )
        labels = self._points.labels[rows][point_idx]
        matches = (scores[groups, point_idx] <= max_scores[groups]) & search.may_want(
            query_idx[groups], labels, labels
        )
        groups = groups[matches]
        point_idx = point_idx[matches]

        hit_offsets = lengths_to_offsets(np.diff(offsets)[groups])
        hits = offsets_to_parent_indices(hit_offsets)
        windows = active[
            offsets[groups[hits]] + np.arange(len(hits)) - hit_offsets[hits]
        ]
        search.offer(
            windows,
            self._points.ids[rows][point_idx[hits]],
            scores[groups, point_idx].astype(np.int64)[hits],
        )
        search.leaves_read += len(query_idx)


def _build_level_bounds(
    values: np.ndarray, leaf_size: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the minimum and maximum values in each node, for every level from the leaves to the root."""
    levels = [_compute_bounding_boxes(values, values, leaf_size)]
    while len(levels[-1][0]) > 1:
        levels.append(_compute_bounding_boxes(*levels[-1], FANOUT))
    return levels


def _compute_bounding_boxes(
    lower: np.ndarray, upper: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of the minimum bounding box of each group of ``group_size`` consecutive boxes."""
    starts = np.arange(0, len(lower), group_size)
    return np.minimum.reduceat(lower, starts), np.maximum.reduceat(upper, starts)


def _select_exact_dtype(max_sum: int) -> type:
    """Return the fastest dtype for matrix products that represents every integer up to ``max_sum`` exactly."""
    return (
        np.float32 if max_sum < 2**24 else np.float64 if max_sum < 2**53 else np.int64
    )
