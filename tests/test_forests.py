"""Tests for subtree totals against a reference traversal from each node to its root."""

import random
from unittest.mock import patch

import pytest

from tests.support import frame
from tillwatch.operators import forests
from tillwatch.operators.forests import subtree_totals


def collect_subtree_totals(spark, rows: list[tuple]) -> list[tuple]:
    forest_df = frame(spark, "id long, above long, amount long", rows)
    return sorted(
        map(
            tuple,
            subtree_totals(forest_df, ["amount"], node="id", parent="above").collect(),
        )
    )


def test_aggregates_deep_chain_high_fanout_and_missing_parents_in_few_iterations(spark):
    rng = random.Random(3)
    parents = {0: None, 600: 9_999, 601: None} | {
        node: node - 1 for node in range(1, 200)
    }
    parents |= {
        node: rng.choice([7, 600, rng.randrange(node)]) for node in range(200, 600)
    }
    rows = [
        (node, parent, rng.choice([None, -2, 1, 5])) for node, parent in parents.items()
    ]
    expected = dict.fromkeys(parents, 0)
    for node, _, amount in rows:
        while node in parents:
            expected[node] += amount or 0
            node = parents[node]
    with patch.object(
        forests, "materialize", wraps=forests.materialize
    ) as materialize_spy:
        assert collect_subtree_totals(spark, rows) == sorted(expected.items())
    assert materialize_spy.call_count == 1 + 8


def test_empty_forest_yields_no_totals(spark):
    assert collect_subtree_totals(spark, []) == []


@pytest.mark.parametrize("rows", [[(1, 1, 0)], [(1, 2, 0), (2, 3, 0), (3, 1, 0)]])
def test_cycle_is_rejected(spark, rows):
    with pytest.raises(ValueError, match="leads in a circle"):
        collect_subtree_totals(spark, rows)
