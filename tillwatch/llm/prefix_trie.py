"""Build a prefix trie of conversations to measure how much text is shared and only needs processing once.

Each conversation is a path of turn digests, so sorting by path makes the members of any node contiguous. The sorted
paths are range-partitioned into shards at a few sampled conversations, the splitters. A node can span shards only if
it lies on a splitter's path; these boundary nodes form the splitter trie, which is broadcast. Each shard computes all
its other nodes in one stack-based traversal and emits partial totals for boundary nodes, which are then summed. This
avoids skew: a first turn or a whole conversation shared by a third of the corpus is spread over a third of the shards.
No text is shuffled.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.frames import make_arrow_udf, broadcast_with_code, sanitize_text
from tillwatch.sources.scratch import materialize

# Splitters are dropped until their paths total at most this many turns, which bounds the broadcast size.
MAX_SKELETON_TURNS = 1_000_000
MAX_SHARDS = 32_768
MAX_RUN = 10_000

_DIGEST_BYTES = 16
_SAMPLES_PER_SHARD = 16
_ROWS_PER_BATCH = 2_000

_NODE = ("conv_id", "depth")
_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_WALKED = pa.schema(
    dict.fromkeys(
        ("joint", "parent_joint", *_NODE, "parent_conv_id", *_TOTALS), pa.int64()
    )
    | {"members": pa.list_(pa.int64())}
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``conv_id`` (the smallest member id) and ``depth`` (in turns).

    ``nodes`` has one row per node, with ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, the subtree
    totals ``n_leaves`` and ``saved_tokens``, and ``n_ends`` (members that end at the node). ``endings`` lists those
    ``members`` in ascending chunks of at most ``MAX_RUN``, each with its node's key and ``n_ends``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    turns_per_shard: int = 2_000_000,
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns, compared by role and text, is a node; the root is the empty prefix. A node saves its
    last turn's ``tokens`` (by default, the text's UTF-8 byte length) for every member but one. ``conversations`` may
    supply additional ``conv_id`` values, which end at the root if they have no turns. ``turns_per_shard`` does not
    affect the result.

    Null turn numbers sort first. Rows with the same turn number, including duplicates, count as separate turns and are
    ordered by digest. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. With no
    conversations, the trie is empty and has no root. Other columns are ignored.
    """
    spark = turns.sparkSession
    paths = materialize(
        _build_paths(
            turns,
            conversations,
            F.octet_length(sanitize_text("text")) if tokens is None else tokens,
        )
    )
    splitters = _choose_splitters(paths, turns_per_shard)
    splitter_trie = broadcast_with_code(spark, _SplitterTrie(splitters))

    def assign_shards(batch_paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(
                splitter_trie.value.shard_of,
                batch_paths.to_pylist(),
                conv_ids.to_pylist(),
            ),
            pa.int32(),
        )

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, members in groupby(_iter_tuples(batches), itemgetter(0)):
            yield from _to_record_batches(
                _traverse_shard(splitter_trie.value, shard, members), _WALKED
            )

    shard_results = materialize(
        paths.select(
            make_arrow_udf(spark, assign_shards, "int")("path", "conv_id").alias(
                "shard"
            ),
            *paths.columns,
        )
        .repartitionById(len(splitters) + 1, "shard")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(traverse_shards, from_arrow_schema(_WALKED))
    )
    return _merge_shard_results(shard_results)


def compute_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the ascending, comma-joined decimal ids that end at each.

    Partial digests cannot be merged, so a node with several chunks is hashed incrementally, in chunk order.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, node_chunks in groupby(_iter_tuples(batches), itemgetter(0, 1)):
            digest = hashlib.sha256()
            for index, (*_, joined_ids) in enumerate(node_chunks):
                digest.update((f",{joined_ids}" if index else joined_ids).encode())
            yield pa.record_batch(
                [[value] for value in (*node, digest.hexdigest())],
                [*_NODE, "ends_sha256"],
            )

    chunks = trie.endings.withColumn(
        "listed", F.array_join(F.col("members").cast("array<string>"), ",")
    )
    is_single_chunk = F.size("members") == F.col("n_ends")
    digests = chunks.where(is_single_chunk).select(
        *_NODE, F.sha2("listed", 256).alias("ends_sha256")
    )
    multi_chunk = chunks.where(~is_single_chunk).select(
        *_NODE, F.col("members")[0].alias("first"), "listed"
    )
    sorted_chunks = multi_chunk.repartition(*_NODE).sortWithinPartitions(
        *_NODE, "first"
    )
    digests = digests.union(sorted_chunks.mapInArrow(hash_chunks, digests.schema))
    return trie.nodes.join(digests, list(_NODE), "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


class _SplitterTrie:
    """Trie of the splitters' paths, which gives each boundary node a ``joint`` id.

    Shard ``i + 1`` starts at splitter ``i``. Children sort after the members that end at a node, so the last shard a
    boundary node spans can tell whether it is a leaf. That shard owns the node and is the one that counts it.
    """

    def __init__(self, splitters: Sequence[tuple[bytes, int]]):
        self.splitters = splitters
        self.children: dict[tuple[int, bytes], int] = {}
        self.last_shard = {0: len(splitters)}
        for shard, (path, _) in enumerate(splitters, 1):
            node_id = 0
            for digest in _split_digests(path):
                node_id = self.children.setdefault(
                    (node_id, digest), len(self.children) + 1
                )
                self.last_shard[node_id] = shard

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


@dataclass(slots=True)
class _OpenNode:
    """A node on the current conversation's path, with its running totals for this shard."""

    digest: bytes
    tokens: int
    joint: int | None
    conv_id: float = math.inf
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    closed_children: list[dict] = field(default_factory=list)


def _traverse_shard(
    splitter_trie: _SplitterTrie, shard: int, members: Iterable[tuple]
) -> Iterator[dict]:
    """Traverse one shard's sorted conversations, yielding rows in the ``_WALKED`` schema."""
    stack = [_OpenNode(b"", 0, 0)]

    def unwind_stack(target_size: int) -> Iterator[dict]:
        while len(stack) > target_size:
            node = stack.pop()
            is_owner_shard = (
                node.joint is None or splitter_trie.last_shard[node.joint] == shard
            )
            yield from _close_node(
                node, stack[-1] if stack else None, len(stack), is_owner_shard
            )

    for _, conv_id, path, tokens in members:
        digests, prefix_len = _split_digests(path), 0
        while (
            prefix_len < min(len(digests), len(stack) - 1)
            and stack[prefix_len + 1].digest == digests[prefix_len]
        ):
            prefix_len += 1
        yield from unwind_stack(prefix_len + 1)
        for digest, n_tokens in zip(digests[prefix_len:], tokens[prefix_len:]):
            stack.append(
                _OpenNode(
                    digest,
                    n_tokens,
                    splitter_trie.children.get((stack[-1].joint, digest)),
                )
            )
        stack[-1].ends.append(conv_id)
    yield from unwind_stack(0)


def _close_node(
    node: _OpenNode, parent: _OpenNode | None, depth: int, is_owner_shard: bool
) -> Iterator[dict]:
    """Add a node's totals to its parent's and yield the rows that are ready.

    The node's own row is buffered until the parent's ``conv_id`` is known, unless the parent is a boundary node.
    """
    conv_id = min([node.conv_id, *node.ends[:1]])
    n_convs = node.n_convs + len(node.ends)
    n_leaves = node.n_leaves + (is_owner_shard and node.n_convs == 0)
    saved_tokens = node.saved_tokens + (n_convs - is_owner_shard) * node.tokens
    node_key = {"joint": node.joint, "conv_id": conv_id, "depth": depth}
    row = node_key | dict(
        zip(_TOTALS, (n_convs, node.n_children, n_leaves, saved_tokens, len(node.ends)))
    )
    yield from (child | {"parent_conv_id": conv_id} for child in node.closed_children)
    yield from (
        node_key | {"n_ends": len(node.ends), "members": chunk}
        for chunk in batched(node.ends, MAX_RUN)
    )
    if parent is None:
        yield row
        return
    parent.conv_id = min(parent.conv_id, conv_id)
    parent.n_convs += n_convs
    parent.n_children += is_owner_shard
    parent.n_leaves += n_leaves
    parent.saved_tokens += saved_tokens
    if parent.joint is None:
        parent.closed_children.append(row)
    else:
        yield row | {"parent_joint": parent.joint}


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return one row per ``conv_id``, with its ``path`` of turn digests and its per-turn ``tokens``."""
    role = sanitize_text("role")
    content = F.concat(
        F.length(role).cast("string"), F.lit(":"), role, sanitize_text("text")
    )
    digest = F.left(F.sha2(content, 256), F.lit(2 * _DIGEST_BYTES))
    step = F.struct(
        "turn",
        digest.alias("digest"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    steps = turns.select(F.col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return (
        steps.where(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.array_join("steps.digest", "")).alias("path"),
            "steps.tokens",
        )
    )


def _choose_splitters(
    paths: DataFrame, turns_per_shard: int
) -> list[tuple[bytes, int]]:
    """Sample ``(path, conv_id)`` boundaries that split the sorted paths into shards with similar turn counts."""
    weight = F.size("tokens") + 1
    total_weight = paths.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        max(
            paths.sparkSession.sparkContext.defaultParallelism,
            total_weight // turns_per_shard,
        ),
        MAX_SHARDS,
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("conv_id"), 11) / 2.0**53
    # Both unpartitioned windows run only over the sample, which has about _SAMPLES_PER_SHARD rows per shard.
    splitters = (
        paths.where(
            uniform_hash < weight * (_SAMPLES_PER_SHARD * n_shards / total_weight)
        )
        .select("path", "conv_id", weight.alias("weight"))
        .withColumn("place", F.row_number().over(Window.orderBy("path", "conv_id")))
        .where(
            F.col("place") % min(_SAMPLES_PER_SHARD, math.ceil(total_weight / n_shards))
            == 0
        )
        .withColumn(
            "turns",
            F.sum("weight").over(Window.orderBy("weight", F.xxhash64("conv_id"))),
        )
        .where(F.col("turns") <= MAX_SKELETON_TURNS)
    )
    return sorted((bytes(row.path), row.conv_id) for row in splitters.collect())


def _merge_shard_results(shard_results: DataFrame) -> PrefixTrie:
    """Sum each boundary node's partial totals and propagate its ``conv_id`` to its children and member chunks."""
    totals = shard_results.where(F.isnull("members"))
    chunks = shard_results.where(F.isnotnull("members"))
    boundary_nodes = materialize(
        totals.where(F.isnotnull("joint"))
        .groupBy("joint", "parent_joint", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(total).alias(total) for total in _TOTALS),
        )
    )
    boundary_lookup = F.broadcast(
        boundary_nodes.selectExpr(
            "joint AS named", "conv_id AS name", "n_ends AS all_ends"
        )
    )
    nodes = (
        totals.where(F.isnull("joint"))
        .unionByName(boundary_nodes, allowMissingColumns=True)
        .join(boundary_lookup, F.col("parent_joint") == F.col("named"), "left")
        .select(
            *_NODE,
            F.coalesce("name", "parent_conv_id").alias("parent_conv_id"),
            *_TOTALS,
        )
    )
    endings = chunks.join(
        boundary_lookup, F.col("joint") == F.col("named"), "left"
    ).selectExpr(
        "coalesce(name, conv_id) AS conv_id",
        "depth",
        "coalesce(all_ends, n_ends) AS n_ends",
        "members",
    )
    return PrefixTrie(nodes, endings)


def _split_digests(path: bytes) -> list[bytes]:
    return [
        path[start : start + _DIGEST_BYTES]
        for start in range(0, len(path), _DIGEST_BYTES)
    ]


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))
