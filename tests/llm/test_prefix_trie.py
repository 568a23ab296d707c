"""Tests for the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from collections.abc import Mapping

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import sort_by_repr, with_conflicting_columns
from tests.support import frame
from tillwatch.llm import prefix_trie as tries
from tillwatch.llm.prefix_trie import compute_ending_digests, build_prefix_trie
from tillwatch.llm.queries import SCHEMAS

TURNS = [
    ("user", "hi"),
    ("user", "hi"),
    ("assistant", "hi"),
    ("use", "rhi"),
    ("", ""),
    ("user", "ça va? 😀"),
]


def reference_trie(conversations: Mapping[int, tuple]) -> list[tuple]:
    """Compute the expected ``compute_ending_digests`` rows by brute force, excluding ``n_ends``."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = {node[:-1] for node in ids_by_prefix if node}
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        n_children = sum(len(other) == len(node) + 1 for other in subtree)
        n_leaves = sum(other not in parents for other in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                n_children,
                n_leaves,
                saved_tokens,
                digest,
            )
        )
    return sort_by_repr(rows)


def build_trie(
    spark, conversations: Mapping[int, tuple], **options
) -> tries.PrefixTrie:
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = frame(spark, "conv_id long", [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(
        with_conflicting_columns(frame(spark, SCHEMAS["conversations"], rows)),
        ids_df,
        **options,
    )


def collect_nodes(nodes: DataFrame) -> list[tuple]:
    return sort_by_repr(map(tuple, nodes.drop("n_ends").collect()))


def random_conversations(seed: int) -> dict[int, tuple]:
    rng = random.Random(seed)
    duplicate_turns = tuple(rng.choices(TURNS, k=3))
    ids = rng.sample(range(-50, 2000), 400)
    return {
        conv_id: (
            duplicate_turns
            if conv_id % 3 == 0
            else tuple(rng.choices(TURNS, k=rng.randrange(6)))
        )
        for conv_id in ids
    }


@pytest.mark.parametrize(("seed", "turns_per_shard"), [(1, 10**6), (2, 40)])
def test_nodes_match_reference_regardless_of_shard_count(spark, seed, turns_per_shard):
    conversations = random_conversations(seed)
    trie = build_trie(spark, conversations, turns_per_shard=turns_per_shard)
    assert collect_nodes(compute_ending_digests(trie)) == reference_trie(conversations)
    assert sorted(
        member for row in trie.endings.collect() for member in row.members
    ) == sorted(conversations)


def test_nodes_match_reference_when_skeleton_is_downsampled(spark, monkeypatch):
    monkeypatch.setattr(tries, "MAX_SKELETON_TURNS", 7)
    conversations = random_conversations(3) | {
        5000: tuple(TURNS * 20),
        5001: (*TURNS * 10, ("user", "x" * 300_000)),
    }
    assert collect_nodes(
        compute_ending_digests(build_trie(spark, conversations))
    ) == reference_trie(conversations)


def test_nulls_sort_first_or_become_empty_and_tied_turns_are_kept(spark):
    rows = [
        (1, None, None, "a"),
        (1, 0, "user", None),
        (2, 5, "", "a"),
        (2, 6, "user", ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 0, "user", "y"),
        (4, 0, "user", "x"),
    ]
    rows += [(5, 0, "user", "z")] * 2
    coalesced_turns = (("", "a"), ("user", ""))
    tied_turns = (("user", "x"), ("user", "y"))
    nodes = compute_ending_digests(
        build_prefix_trie(frame(spark, SCHEMAS["conversations"], rows))
    )
    assert collect_nodes(nodes) == reference_trie(
        {
            1: coalesced_turns,
            2: coalesced_turns,
            3: tied_turns,
            4: tied_turns,
            5: (("user", "z"),) * 2,
        }
    )


@pytest.mark.parametrize(
    "conversations", [{}, {7: (), 3: ()}], ids=["no conversations", "no turns"]
)
def test_root_is_absent_without_conversations_and_leaf_without_turns(
    spark, conversations
):
    assert collect_nodes(
        compute_ending_digests(build_trie(spark, conversations))
    ) == reference_trie(conversations)


def test_heavily_duplicated_conversation_spans_shards_and_uses_custom_token_counts(
    spark,
):
    turns = spark.range(9000).selectExpr(
        "id AS conv_id", "0 AS turn", "'' AS role", "STRING(id * (id % 3)) AS text"
    )
    trie = build_prefix_trie(turns, tokens=F.lit(7), turns_per_shard=1000)
    hot_node_filter = "conv_id = 0 AND depth = 1"
    assert trie.nodes.filter(hot_node_filter).select(
        "n_convs", "n_leaves", "saved_tokens"
    ).collect() == [(3000, 1, 7 * 2999)]
    assert (
        trie.endings.filter(hot_node_filter).agg(F.max(F.size("members"))).first()[0]
        < 1200
    )
