"""Vectorized BPE merging over batches of words, using contiguous rank arrays.

Each word is stored as a row of parts and a row of merge ranks, one per boundary between adjacent parts. Each step finds
the leftmost minimum rank, deletes that boundary, and recomputes the two neighbouring ranks. Words with the same number
of parts share a matrix. A step shortens them by one part, after which they are batched with the words of that length.
"""

import heapq

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets

# Scanning is quadratic in word length, so longer words use a heap to find each minimum. Both paths give the same ids.
MAX_SCANNED_BYTES = 256

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge lookup built from ``table``, whose rows are (left id, right id, merged id) in rank order."""

    def __init__(self, table: np.ndarray):
        # For duplicate pairs, use the rank of the last occurrence.
        pairs, reversed_indices = np.unique(
            _pack_pair(table[::-1, 0], table[::-1, 1]), return_index=True
        )
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(len(table) - 1 - reversed_indices, _NO_MERGE).astype(
            np.int32
        )
        self._results = table[:, 2].astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words in ``symbols`` delimited by ``offsets``; return the tokens and new word offsets."""
        tokens = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        counts = lengths.copy()
        for word in np.flatnonzero(lengths > MAX_SCANNED_BYTES):
            merged = self._merge_long(tokens[offsets[word] : offsets[word + 1]])
            tokens[offsets[word] : offsets[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )

        max_len = lengths.max(where=lengths <= MAX_SCANNED_BYTES, initial=0)
        words = np.empty(0, np.int64)
        parts = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len), np.int32)
        for width in range(max_len, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_parts = tokens[offsets[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate([ranks, self._adjacent_ranks(new_parts)])
            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(words)), merge_pos] == _NO_MERGE
            (
                tokens[offsets[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (parts[done], width)
            words = words[~done]
            parts, ranks = self._delete_boundaries(
                parts[~done], ranks[~done], merge_pos[~done]
            )

        valid_mask = np.arange(len(tokens)) < np.repeat(offsets[:-1] + counts, lengths)
        return tokens[valid_mask], lengths_to_offsets(counts)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)

    def _adjacent_ranks(self, parts: np.ndarray) -> np.ndarray:
        """Return the merge rank of each part with the next one. The last part gets ``_NO_MERGE``."""
        ranks = np.full(parts.shape, _NO_MERGE, np.int32)
        ranks[..., :-1] = self._rank_of(parts[..., :-1], parts[..., 1:])
        return ranks

    def _delete_boundaries(
        self, parts: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """In each row, merge the part at ``pos`` with the next one and update the neighbouring ranks."""
        (n_rows, width), rows = parts.shape, np.arange(len(pos))
        parts[rows, pos], ranks[rows, pos] = self._results[ranks[rows, pos]], _NO_MERGE
        keep_mask = np.arange(width) != pos[:, None] + 1
        parts = parts[keep_mask].reshape(n_rows, width - 1)
        ranks = ranks[keep_mask].reshape(n_rows, width - 1)
        for left in (pos - 1, pos):
            in_bounds = (left >= 0) & (left < width - 2)
            row, column = rows[in_bounds], left[in_bounds]
            ranks[row, column] = self._rank_of(
                parts[row, column], parts[row, column + 1]
            )
        return parts, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Apply merges to a single long word, using a min-heap of ranks and a doubly linked list of parts."""
        parts = symbols.tolist()
        ranks = self._adjacent_ranks(symbols).tolist()
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        rank_cache = {}
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[pos], ranks[right] = (
                int(self._results[rank]),
                None,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = parts[left], parts[next_pos[left]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(self._rank_of(*np.array(pair)))
                    ranks[left] = rank_cache[pair]
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * size + left)
        return [part for part in parts if part is not None]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
