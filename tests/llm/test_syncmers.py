"""Tests for closed syncmers against a reference loop, and for the similarity of duplicate, edited and unrelated texts."""

from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, collect_rows, documents, generate_text
from tests.support import frame, plan_of
from tillwatch.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    fingerprint_digest,
    fingerprint_documents,
    fingerprint_similarity,
    matching_positions,
)


def spark_hash(symbols: list[str]) -> int:
    value = 42
    for symbol in symbols:
        value = xxhash.xxh64_intdigest(symbol.encode(), value)
    return value - 2**64 * (value >= 2**63)


def reference_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    smer_hashes = [spark_hash(symbols[i : i + s]) for i in range(len(symbols) - s + 1)]
    starts = range(len(symbols) - k + 1)
    return [
        i
        for i in starts
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ] or [0]


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [
        (Syncmers(8, 2, "[^ ]+"), lambda text: [*filter(None, text.split(" "))]),
        (Syncmers(12, 4, CHARACTER_PATTERN), list),
    ],
)
def test_anchors_match_reference_and_have_bounded_gaps(spark, syncmers, split):
    fingerprinted_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS), syncmers)
    rows = collect_rows(fingerprinted_df)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        positions = [anchor["position"] for anchor in row["anchors"]]
        assert positions == reference_syncmer_positions(
            split(row["text"] or ""), syncmers.k, syncmers.s
        )
        assert all(
            curr - prev <= syncmers.k - syncmers.s for prev, curr in pairwise(positions)
        )
    assert "Python" not in plan_of(fingerprinted_df) and "Exchange" not in plan_of(
        fingerprinted_df
    )


def test_similarity_reflects_overlap_regardless_of_position(spark):
    text1, text2, text3 = (generate_text(300, seed) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + i * 37 % 1000) for i in range(400))
    pairs = {
        "equal": (text1, text1),
        "both empty": (None, ""),
        "short": ("a b", "a c"),
        "unrelated": (text1, text2),
        "half replaced": (f"{text1} {text2}", f"{text1} {text3}"),
        "moved": (text1, f"{text2} {text1}"),
        "unspaced": (cjk_text, cjk_text[200:]),
    }
    pairs_df = frame(
        spark,
        "name string, a string, b string",
        [(name, *pair) for name, pair in pairs.items()],
    )
    a, b = F.col("a"), F.col("b")
    comparison_df = pairs_df.withColumns(
        {side: Syncmers().anchors(side) for side in "ab"}
    ).select(
        "name",
        fingerprint_similarity(a, b),
        fingerprint_digest(a) == fingerprint_digest(b),
        matching_positions(a, b),
        a["position"],
    )
    results = {name: values for name, *values in comparison_df.collect()}
    similarities = {name: values[0] for name, values in results.items()}
    assert [
        similarities[name] for name in ("equal", "both empty", "short", "unrelated")
    ] == [1, 1, 0, 0]
    assert [
        similarities[name] for name in ("half replaced", "moved", "unspaced")
    ] == pytest.approx([1 / 3, 0.5, 0.5], abs=0.07)
    assert {name for name, values in results.items() if values[1]} == {
        "equal",
        "both empty",
    }
    *_, matches, a_positions = results["moved"]
    assert sorted(map(tuple, matches)) == [
        (position, position + 300) for position in a_positions
    ]


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="s must be"):
        Syncmers(k=3, s=3)
