"""Tests for table diffs against a Python multiset reference and hand-computed cases."""

import math
import random
from collections import Counter

import pytest

from tests.support import frame, plan_of
from tillwatch.domain import DELIVERY_ID
from tillwatch.operators import differences
from tillwatch.operators.differences import diff_tables
from tillwatch.plans.cleaning import training_table_diff
from tillwatch.sources.scratch import materialize
from tillwatch.sources.store import VersionedTable, write_table

SCHEMA = f"{DELIVERY_ID} long, a double, b double, Note string"


def test_diff_matches_multiset_difference_with_duplicates_nulls_and_hot_key(
    spark, small_keys_are_hot, tmp_path
):
    rng = random.Random(10)

    def generate_row() -> tuple:
        key = rng.choice([None, 0, 0, rng.randrange(150), rng.randrange(150)])
        a = float(rng.randrange(60)) if key == 0 else rng.choice([None, 1.5])
        return key, a, rng.choice([None, 0.0]), rng.choice([None, "", "x"])

    old_rows = [generate_row() for _ in range(400)] + [(1, 2.0, 3.0, "many")] * 25_000
    new_rows = [*old_rows[60:450], *(generate_row() for _ in range(60))]
    targets = [str(tmp_path / name) for name in ("old", "new", "changes")]
    for rows, target in zip((old_rows, new_rows), targets):
        write_table(frame(spark, SCHEMA, rows), target, "A version.")
    summary = training_table_diff(spark, {}, *targets, rebuild=False).collect()

    changes = VersionedTable(spark, targets[2]).read().collect()
    removed, added = (
        Counter(row[:-1] for row in changes if row[-1] == change)
        for change in ("removed", "added")
    )
    assert (removed, added) == (
        Counter(old_rows) - Counter(new_rows),
        Counter(new_rows) - Counter(old_rows),
    )
    expected = []
    for key in {row[0] for row in removed + added}:
        key_rows = [
            [row for row in rows if row[0] == key]
            for rows in (old_rows, new_rows, removed.elements(), added.elements())
        ]
        columns = zip(("", "a", "b", "Note"), zip(*key_rows[0]), zip(*key_rows[1]))
        changed_columns = ",".join(
            sorted(name for name, before, after in columns if set(before) != set(after))
        )
        change_type = (
            "changed"
            if key_rows[0] and key_rows[1]
            else "added" if key_rows[1] else "removed"
        )
        expected.append(
            (
                key,
                change_type,
                *map(len, key_rows),
                changed_columns if change_type == "changed" else None,
            )
        )
    assert sorted(map(tuple, summary), key=repr) == sorted(expected, key=repr)


def test_doubles_match_only_within_tolerance(spark):
    cases = {
        1: ([(0.1 + 0.2, 1e12)], [(0.3, 1e12 + 900)], None),
        2: ([(0.0, 4e-10)], [(-0.0, -5e-10)], None),
        3: (
            [(math.nan, math.inf), (None, 1.0)],
            [(math.nan, math.inf), (None, 1 + 1e-12)],
            None,
        ),
        4: ([(1.0, 1e12)], [(1 + 2e-9, 1e12 + 900)], (1, 1, ["a"])),
        5: ([(1.0, 2.0)] * 3, [(1 + 1e-12, 2.0), (1 - 1e-12, 2.0)], (1, 0, [])),
        6: ([(1.0, 2.0), (3.0, 4.0)], [(1.0, 4.0), (3.0, 2.0)], (2, 2, [])),
        7: (
            [(1.0, 5.0), (1 + 8e-10, 6.0)],
            [(1 + 16e-10, 5.0), (1 + 8e-10, 6.0)],
            (1, 1, []),
        ),
        8: ([(None, math.inf)], [(0.0, 1e308)], (1, 1, ["a", "b"])),
        9: ([(1.0, 5.0), (1 + 8e-10, 5.0)], [(1 + 16e-10, 5.0)], (1, 0, ["a"])),
    }
    old_rows, new_rows = (
        [(key, *row, "") for key, case in cases.items() for row in case[side]]
        for side in (0, 1)
    )
    actual = diff_tables(
        frame(spark, SCHEMA, old_rows), frame(spark, SCHEMA, new_rows), DELIVERY_ID
    ).keys.collect()
    assert {row[0]: row[-3:] for row in actual} == {
        key: case[2] for key, case in cases.items() if case[2]
    }


@pytest.mark.parametrize(
    ("most_keys", "broadcasts"),
    [(100, 2), (99, 0)],
    ids=["to either table", "too many"],
)
def test_key_hashes_are_broadcast_only_within_limit(
    spark, monkeypatch, most_keys, broadcasts
):
    plans = []
    monkeypatch.setattr(
        differences,
        "materialize",
        lambda df: plans.append(plan_of(df)) or materialize(df),
    )
    monkeypatch.setattr(differences, "_MOST_BROADCAST_KEYS", most_keys, raising=False)
    old_df = frame(spark, SCHEMA, [(key, 1.0, 2.0, "") for key in (None, *range(199))])
    new_df = frame(
        spark,
        SCHEMA,
        [
            (key, 1.0, 2.0 if key in range(100) else 3.0, "")
            for key in (None, *range(199))
        ],
    )
    diff = diff_tables(old_df, new_df, DELIVERY_ID)
    assert (
        "".join([*plans, *map(plan_of, diff)]).count("BroadcastExchange") == broadcasts
    )
    assert {row[0]: row[-1] for row in diff.keys.collect()} == dict.fromkeys(
        [None, *range(100, 199)], ["b"]
    )


def test_handles_empty_table_and_no_double_columns(spark):
    diff = diff_tables(spark.range(0), spark.range(2), "id")
    assert sorted(diff.rows.collect()) == [(0, "added"), (1, "added")]


def test_schema_mismatch_is_rejected(spark):
    with pytest.raises(ValueError, match="differ in the columns a"):
        diff_tables(
            frame(spark, SCHEMA, []),
            frame(spark, SCHEMA.replace("a double", "a int"), []),
            DELIVERY_ID,
        )
