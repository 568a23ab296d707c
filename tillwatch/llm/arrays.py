"""Vectorised helpers for tokenising and hashing words in an Arrow batch without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * width) - 1 for width in range(9)], np.uint64)

# Lookup tables indexed by byte value. Every byte of a non-ASCII character counts as part of a word.
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_WORD = np.array([value > 127 or bytes([value]).isalnum() for value in range(256)])
IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
IS_SYMBOL = ~IS_WORD & ~IS_SPACE


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and each value's start offset followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`flatten_bytes`, but append a newline to each text so that words cannot span adjacent texts."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the list offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Split a byte buffer at ``offsets`` into an Arrow string or binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        data_type
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_offsets = lengths_to_offsets((ends - starts + 7) // 8)
    span_indices = offsets_to_parent_indices(block_offsets)
    block_starts = starts[span_indices] + 8 * (
        np.arange(len(span_indices)) - block_offsets[span_indices]
    )
    remaining_bytes = ends[span_indices] - block_starts
    block_hashes = splitmix64(
        splitmix64(
            uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        + remaining_bytes.astype(np.uint64)
    )
    return np.diff(np.cumulative_sum(block_hashes, include_initial=True)[block_offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
