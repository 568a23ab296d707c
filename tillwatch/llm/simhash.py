"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku et al., "Detecting Near-Duplicates", 2007).

If two fingerprints differ in at most ``d`` bits and are split into ``b`` blocks, at least ``b - d`` blocks match
exactly. Bucketing on every combination of that many blocks therefore puts them in a common bucket, where their Hamming
distance is verified. Fingerprints are deduplicated first, oversized buckets are split again in the same way, and each
bucket emits an edge per member rather than per pair. No matching pair is missed, and the bucket size that a task must
hold is bounded.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import flatten_lists
from tillwatch.llm.frames import (
    make_arrow_udf,
    document_key,
    sanitize_text,
    anti_join_keys,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

BITS = 64
SEED = 42

# Verifying a pair is much cheaper than shuffling a row, so blocks are sized for buckets of up to this many members.
_TYPICAL_BUCKET_SIZE = 64

# Maps an array of a bucket's fingerprints to an array of edges (``a``, ``b``) that connect its near duplicates.
Verifier = Callable[[Column], Column]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingles have ``shingle_words`` words, and matches differ in at most ``max_distance`` bits.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 hash of
    more than half of the shingles, counting duplicates. A text shorter than a shingle is treated as one shingle, and a
    text with no words has fingerprint 0. ``max_bucket`` limits how many fingerprints are compared at once and does not
    affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.max_bucket < 2**self.max_distance
        ):
            raise ValueError(
                "shingles need a word, and a bucket must have room for 2 ** max_distance fingerprints"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, signed 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Null and empty texts have fingerprint 0, so they form one group. A null id is used as the ``component_id`` only if
    the group has no other id. Other columns are ignored.
    """
    grouped_df = _group_by_fingerprint(docs, simhash, id_column, text_column)
    return grouped_df.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group from :func:`find_near_duplicate_groups`."""
    duplicate_keys = (
        _group_by_fingerprint(docs, simhash, id_column, text_column)
        .filter(F.col("key") != F.col("first"))
        .select("key")
    )
    return anti_join_keys(
        docs,
        document_key(id_column, text_column),
        materialize(duplicate_keys),
        once=True,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    simhash: SimHash = SimHash(),
    verifier: Verifier | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct ``fingerprint`` values.

    The edges have the same connected components as the full set of near-duplicate pairs.
    """
    verifier = verifier or make_arrow_udf(
        fingerprints.sparkSession,
        partial(_verify_buckets, simhash.max_distance),
        "array<struct<a: long, b: long>>",
    )
    masks = F.lit(build_block_masks(fingerprints.count(), simhash.max_distance)).cast(
        "array<long>"
    )
    exploded_df = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    edge_dfs = []
    while True:
        bucket_key = F.struct(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        )
        members = exploded_df.select("fingerprint", bucket_key.alias("bucket"))
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets = materialize(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter("size > 1")
        )
        members = lookup_join(members, buckets, "bucket", "inner")
        oversized = F.col("size") > simhash.max_bucket
        grouped_df = (
            members.filter(~oversized)
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(grouped_df.select(F.inline(verifier(F.col("members")))))
        if buckets.filter(oversized).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        refined_masks = _refine_masks(F.col("varying"), simhash.max_distance)
        exploded_df = materialize(
            members.filter(oversized)
            .select("fingerprint", F.explode(refined_masks).alias("mask"))
            .distinct()
        )


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bitmasks just wide enough for ``n_fingerprints``. Every near-duplicate pair matches under one."""
    required_bits = math.log2(max(n_fingerprints / _TYPICAL_BUCKET_SIZE, 1))
    n_blocks = next(
        n
        for n in range(max_distance + 1, BITS + 1)
        if BITS * (n - max_distance) / n >= required_bits
    )
    blocks = [
        sum(1 << bit for bit in range(block_idx, BITS, n_blocks))
        for block_idx in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(varying_bits: Column, max_distance: int) -> Column:
    """Return masks that split an oversized bucket. Each covers all its constant bits and one block of varying bits."""
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS))
    )
    free_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block_idx: Column) -> Column:
        block = F.filter(free_bits, lambda _, i: i % (max_distance + 1) == block_idx)
        return F.aggregate(
            block, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(max_distance + 1))), build_mask)


def _group_by_fingerprint(
    docs: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``first``."""
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_fingerprints, simhash.shingle_words), "long"
    )
    hashed_df = docs.select(
        document_key(id_column, text_column),
        fingerprint_udf(sanitize_text(text_column)),
    )
    return assign_group_representatives(
        materialize(hashed_df.toDF("key", "fingerprint")), simhash
    )


def assign_group_representatives(
    hashed_df: DataFrame, simhash: SimHash, verifier: Verifier | None = None
) -> DataFrame:
    """Add ``first``, the group's smallest key, to rows of ``key`` and ``fingerprint``. The input is read twice."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), simhash, verifier)
    )
    roots_df = distinct_df.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    min_keys = lookup_join(
        roots_df.drop("first"),
        roots_df.groupBy("root").agg(F.min("first").alias("first")),
        "root",
    )
    return lookup_join(hashed_df, min_keys, "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    word_lists = (
        text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(words, shingle_words) for words in word_lists
            ),
            "<i8",
        )
    )


def _compute_fingerprint(words: Sequence[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _verify_buckets(max_distance: int, buckets: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(buckets)
    edges = [
        _build_bucket_edges(np.sort(members), max_distance)
        for members in np.split(values.to_numpy(), offsets[1:-1])
    ]
    return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))


def _build_bucket_edges(
    members: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    """Return an edge from each of the sorted ``members`` to the smallest in its connected component, without self-loops."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    if np.count_nonzero(adjacency) == len(members):
        return []
    roots = np.arange(len(members), dtype=np.int32)
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(members)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    return [
        (member, root)
        for member, root in zip(members.tolist(), members[roots].tolist())
        if member != root
    ]
